SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_id, dt AS transaction_date, order_ts AS transaction_ts,
       order_id AS transaction_id, customer_id, item_seq AS seq_no, product_id, channel, coupon_code,
       (coupon_code IS NOT NULL)::INTEGER AS coupon_flag, unit_price_currency, quantity, unit_price,
       quantity * unit_price AS gross_amount, discount_pct AS discount_percent,
       ceil(gross_amount * (discount_pct / 100))::BIGINT AS discount_amount, tax_amount,
       gross_amount - discount_amount + tax_amount AS net_amount
FROM order_item_changes
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL AND change_type IN ('insert', 'update_postimage')
QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY commit_version DESC, change_id DESC) = 1
