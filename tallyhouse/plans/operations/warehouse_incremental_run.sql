WITH landed AS (
    SELECT 'order_items' AS feed, landed_on, order_id || '|' || item_seq AS key_text FROM raw_order_items
    UNION ALL SELECT 'order_returns', landed_on, order_id::VARCHAR FROM raw_order_returns
    UNION ALL SELECT 'order_shipments', landed_on, order_id || '|' || shipment_id FROM raw_order_shipments
), cutoff AS (
    SELECT max(landed_on) - 14 AS last_day FROM landed
), delivered AS (
    SELECT *, CASE WHEN landed_on <= (SELECT last_day FROM cutoff) THEN 1 ELSE 2 END AS in_run FROM landed
), unrepeated AS (
    SELECT *, landed_on <= (SELECT last_day FROM cutoff) AS is_early
    FROM cleaned_order_returns
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_dt, return_ts ORDER BY landed_on, row_id) = 1
), replaced AS (
    SELECT order_id FROM unrepeated GROUP BY order_id HAVING bool_or(is_early) AND bool_or(NOT is_early)
), counted AS (
    SELECT run_no, layer, feed,
           (SELECT CASE WHEN layer = 'bronze' THEN count(*) ELSE count(DISTINCT key_text) END
            FROM delivered d WHERE d.feed = feeds.feed AND d.in_run <= run_no) AS row_count
    FROM (VALUES (1), (2), (3)) runs(run_no),
         (VALUES ('bronze'), ('silver'), ('gold')) layers(layer),
         (VALUES ('order_items'), ('order_returns'), ('order_shipments')) feeds(feed)
)
SELECT *, row_count - lag(row_count, 1, 0) OVER (PARTITION BY layer, feed ORDER BY run_no) AS inserted,
       CASE WHEN run_no = 2 AND layer <> 'bronze' AND feed = 'order_returns'
            THEN (SELECT count(*) FROM replaced) ELSE 0 END AS updated
FROM counted
