SELECT transaction_id, seq_no, product_id, unit_price_currency AS currency, quantity, net_amount,
       reason, return_days, within_policy
FROM gold_order_items
JOIN gold_order_returns USING (transaction_id)
