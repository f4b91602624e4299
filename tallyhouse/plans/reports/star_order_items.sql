SELECT transaction_id, seq_no, date_id, quarter, week, is_weekend, customer_id, country, region, product_id,
       brand_name, category_name, channel, unit_price_currency AS currency, quantity, net_amount
FROM gold_order_items
LEFT JOIN gold_dim_date USING (date_id)
LEFT JOIN gold_dim_customers USING (customer_id)
LEFT JOIN gold_dim_products USING (product_id)
