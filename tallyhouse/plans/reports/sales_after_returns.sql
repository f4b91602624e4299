SELECT unit_price_currency AS currency, date_trunc('month', transaction_date)::DATE AS month,
       sum(net_amount) AS net_sales,
       sum(CASE WHEN within_policy = 1 THEN net_amount ELSE 0 END) AS returned_within_policy,
       sum(CASE WHEN within_policy = 0 THEN net_amount ELSE 0 END) AS returned_otherwise,
       sum(CASE WHEN within_policy IS NULL THEN net_amount ELSE 0 END) AS kept_sales
FROM gold_order_items
LEFT JOIN gold_order_returns USING (transaction_id)
WHERE net_amount IS NOT NULL
GROUP BY ALL
