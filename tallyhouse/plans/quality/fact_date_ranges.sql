WITH dated AS (
    SELECT 'order_items' AS feed, 'bronze' AS layer, dt AS order_date, order_ts AS moment FROM raw_order_items
    UNION ALL SELECT 'order_items', 'silver', dt, order_ts FROM silver_order_items
    UNION ALL SELECT 'order_returns', 'bronze', order_dt, return_ts FROM cleaned_order_returns
    UNION ALL SELECT 'order_returns', 'silver', order_dt, return_ts FROM silver_order_returns
    UNION ALL SELECT 'order_shipments', 'bronze', order_dt, NULL FROM cleaned_order_shipments
    UNION ALL SELECT 'order_shipments', 'silver', order_dt, NULL FROM silver_order_shipments
)
SELECT feed, layer, count(*) AS row_count, count(*) - count(order_date) AS undated_rows,
       min(order_date) AS min_date, max(order_date) AS max_date, min(moment) AS min_ts, max(moment) AS max_ts
FROM dated
GROUP BY feed, layer
