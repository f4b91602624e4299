SELECT region, category_name, unit_price_currency AS currency, count(*) AS line_count,
       sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS net_sales, max(transaction_ts) AS last_order_ts
FROM gold_order_items
LEFT JOIN gold_dim_customers USING (customer_id)
LEFT JOIN gold_dim_products USING (product_id)
GROUP BY ALL
