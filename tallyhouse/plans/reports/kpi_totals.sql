SELECT 'currency' AS scope, unit_price_currency AS currency, count(*) AS line_count,
       count(DISTINCT transaction_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS total_sales, total_sales / order_count AS average_order_value
FROM gold_order_items
GROUP BY unit_price_currency
UNION ALL
SELECT 'all', NULL, count(*), count(DISTINCT transaction_id), count(DISTINCT customer_id), sum(quantity)::BIGINT, NULL, NULL
FROM gold_order_items
