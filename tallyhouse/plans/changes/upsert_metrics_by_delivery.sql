WITH landed AS (
    SELECT 'order_items' AS feed, landed_on, order_id || '|' || item_seq AS key_text FROM raw_order_items
    UNION ALL SELECT 'order_returns', landed_on, order_id::VARCHAR FROM raw_order_returns
    UNION ALL SELECT 'order_shipments', landed_on, order_id || '|' || shipment_id FROM raw_order_shipments
), marked AS (
    SELECT *, landed_on = min(landed_on) OVER (PARTITION BY feed, key_text) AS is_new FROM landed
), deliveries AS (
    SELECT feed, landed_on, count(*) AS source_rows, count(*) - count(key_text) AS keyless_rows,
           count(DISTINCT key_text) FILTER (is_new) AS new_keys,
           count(DISTINCT key_text) FILTER (NOT is_new) AS matched_keys,
           count(key_text) - count(DISTINCT key_text) AS repeated_rows
    FROM marked
    GROUP BY feed, landed_on
)
SELECT *, (sum(new_keys) OVER (PARTITION BY feed ORDER BY landed_on))::BIGINT AS table_rows FROM deliveries
