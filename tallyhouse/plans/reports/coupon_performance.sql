SELECT unit_price_currency AS currency, coupon_code, count(DISTINCT transaction_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(gross_amount) AS gross_sales,
       sum(discount_amount)::BIGINT AS discount_total, sum(net_amount) AS net_sales,
       discount_total / nullif(gross_sales, 0) AS discount_rate, net_sales / order_count AS average_order_value
FROM gold_order_items
WHERE net_amount IS NOT NULL
GROUP BY unit_price_currency, coupon_code
