WITH spans AS (
    SELECT order_id, item_seq, count(*) AS change_rows, max(commit_version) AS last_version,
           first(c ORDER BY commit_version, change_id) AS opening,
           last(c ORDER BY commit_version, change_id) AS closing
    FROM order_item_changes c
    WHERE commit_version > (SELECT max(commit_version) - 26 FROM order_item_changes)
      AND order_id IS NOT NULL AND item_seq IS NOT NULL
    GROUP BY order_id, item_seq
), states AS (
    SELECT *, opening.change_type <> 'insert' AS was_there, closing.change_type <> 'delete' AS is_there FROM spans
)
SELECT order_id, item_seq,
       CASE WHEN NOT was_there THEN 'insert' WHEN NOT is_there THEN 'delete' ELSE 'update' END AS net_change,
       change_rows, last_version,
       CASE WHEN was_there THEN opening.dt END AS dt_before, CASE WHEN was_there THEN opening.quantity END AS quantity_before,
       CASE WHEN is_there THEN closing.dt END AS dt_after, CASE WHEN is_there THEN closing.quantity END AS quantity_after
FROM states
WHERE was_there OR is_there
