WITH versioned AS (
    SELECT dense_rank() OVER (ORDER BY landed_on) - 1 AS commit_version, * FROM cleaned_order_items
), commits AS (
    SELECT * EXCLUDE (row_id, landed_on) FROM versioned
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, item_seq, commit_version)
), chained AS (
    SELECT *, lag(commit_version) OVER per_line AS earlier, lead(commit_version) OVER per_line AS later
    FROM commits
    WINDOW per_line AS (PARTITION BY order_id, item_seq ORDER BY commit_version)
)
SELECT commit_version, CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update_postimage' END AS change_type,
       * EXCLUDE (commit_version, earlier, later)
FROM chained
UNION ALL
SELECT later, 'update_preimage', * EXCLUDE (commit_version, earlier, later) FROM chained WHERE later IS NOT NULL
