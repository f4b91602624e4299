WITH keyed AS (
    SELECT 'brands' AS feed, brand_code AS key_text, count(*) AS row_count, count(DISTINCT t) AS version_count
        FROM raw_brands t GROUP BY ALL
    UNION ALL SELECT 'categories', category_code, count(*), count(DISTINCT t) FROM raw_categories t GROUP BY ALL
    UNION ALL SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM raw_customers t GROUP BY ALL
    UNION ALL SELECT 'calendar', date, count(*), count(DISTINCT t) FROM raw_calendar t GROUP BY ALL
    UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT t) FROM raw_products t GROUP BY ALL
    UNION ALL SELECT 'order_items', order_id || '|' || item_seq, count(*), count(DISTINCT t)
        FROM (SELECT * EXCLUDE (row_id, landed_on) FROM raw_order_items) t GROUP BY ALL
    UNION ALL SELECT 'order_returns', order_id::VARCHAR, count(*), count(DISTINCT t)
        FROM (SELECT * EXCLUDE (row_id, landed_on) FROM raw_order_returns) t GROUP BY ALL
    UNION ALL SELECT 'order_shipments', order_id || '|' || shipment_id, count(*), count(DISTINCT t)
        FROM (SELECT * EXCLUDE (row_id, landed_on) FROM raw_order_shipments) t GROUP BY ALL
)
SELECT * FROM keyed WHERE key_text IS NOT NULL AND row_count > 1
