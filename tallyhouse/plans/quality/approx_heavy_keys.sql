WITH counted AS (
    SELECT 'customer_id' AS column_name, customer_id AS key_value, count(*) AS approx_rows FROM raw_order_items GROUP BY ALL
    UNION ALL SELECT 'product_id', product_id, count(*) FROM raw_order_items GROUP BY ALL
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND 100 * approx_rows >= (SELECT count(*) FROM raw_order_items)
