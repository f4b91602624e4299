WITH counted AS (
    SELECT 'brands' AS feed, count(*) AS raw_rows, (SELECT count(*) FROM silver_brands) AS silver_rows,
        count(*) FILTER (regexp_matches(brand_code, '[A-Za-z0-9]')) AS keyed_rows FROM raw_brands
    UNION ALL SELECT 'categories', count(*), (SELECT count(*) FROM silver_categories), count(category_code) FROM raw_categories
    UNION ALL SELECT 'customers', count(*), (SELECT count(*) FROM silver_customers), count(customer_id) FROM raw_customers
    UNION ALL SELECT 'calendar', count(*), (SELECT count(*) FROM silver_calendar), count(date) FROM cleaned_calendar_rows
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM silver_products), count(product_id) FROM raw_products
    UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM silver_order_items),
        count(order_id || '|' || item_seq) FROM raw_order_items
    UNION ALL SELECT 'order_returns', count(*), (SELECT count(*) FROM silver_order_returns),
        count(order_id) FROM raw_order_returns
    UNION ALL SELECT 'order_shipments', count(*), (SELECT count(*) FROM silver_order_shipments),
        count(order_id || '|' || shipment_id) FROM raw_order_shipments
)
SELECT feed, raw_rows, silver_rows, raw_rows - keyed_rows AS bad_key_rows, keyed_rows - silver_rows AS surplus_rows
FROM counted
