WITH orphans AS (
    SELECT 'items_customer' AS relation, customer_id AS key_text FROM gold_order_items ANTI JOIN silver_customers USING (customer_id)
    UNION ALL SELECT 'items_product', product_id FROM gold_order_items ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'items_date', date_id::VARCHAR FROM gold_order_items ANTI JOIN gold_dim_date USING (date_id)
    UNION ALL SELECT 'returns_date', date_id::VARCHAR FROM gold_order_returns ANTI JOIN gold_dim_date USING (date_id)
    UNION ALL SELECT 'shipments_date', date_id::VARCHAR FROM gold_order_shipments ANTI JOIN gold_dim_date USING (date_id)
    UNION ALL SELECT 'returns_order', transaction_id::VARCHAR
        FROM gold_order_returns ANTI JOIN gold_order_items USING (transaction_id)
    UNION ALL SELECT 'shipments_order', transaction_id::VARCHAR
        FROM gold_order_shipments ANTI JOIN gold_order_items USING (transaction_id)
)
SELECT relation, key_text, count(*) AS fact_rows FROM orphans GROUP BY ALL
