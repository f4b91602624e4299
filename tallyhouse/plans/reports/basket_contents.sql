SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders, count(DISTINCT transaction_id) OVER () AS all_orders
FROM (SELECT DISTINCT transaction_id, product_id FROM gold_order_items WHERE product_id IS NOT NULL)
