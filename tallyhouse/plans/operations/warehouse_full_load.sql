SELECT 'bronze' AS layer, 'brands' AS table_name, count(*) AS row_count FROM raw_brands
UNION ALL SELECT 'bronze', 'categories', count(*) FROM raw_categories
UNION ALL SELECT 'bronze', 'customers', count(*) FROM raw_customers
UNION ALL SELECT 'bronze', 'calendar', count(*) FROM raw_calendar
UNION ALL SELECT 'bronze', 'products', count(*) FROM raw_products
UNION ALL SELECT 'bronze', 'order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'bronze', 'order_returns', count(*) FROM raw_order_returns
UNION ALL SELECT 'bronze', 'order_shipments', count(*) FROM raw_order_shipments
UNION ALL SELECT 'silver', 'brands', count(*) FROM silver_brands
UNION ALL SELECT 'silver', 'categories', count(*) FROM silver_categories
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'calendar', count(*) FROM silver_calendar
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'silver', 'order_returns', count(*) FROM silver_order_returns
UNION ALL SELECT 'silver', 'order_shipments', count(*) FROM silver_order_shipments
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM gold_dim_products
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM gold_dim_customers
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM gold_dim_date
UNION ALL SELECT 'gold', 'order_items', count(*) FROM gold_order_items
UNION ALL SELECT 'gold', 'order_returns', count(*) FROM gold_order_returns
UNION ALL SELECT 'gold', 'order_shipments', count(*) FROM gold_order_shipments
UNION ALL SELECT 'gold', 'daily_summary', count(*) FROM daily_summary
