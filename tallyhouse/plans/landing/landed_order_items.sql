SELECT file_name AS source_file, line_id,
       fitted['order_id']::BIGINT AS order_id, fitted['item_seq']::INTEGER AS item_seq,
       fitted['dt']::DATE AS dt, fitted['order_ts']::TIMESTAMP AS order_ts,
       fitted['customer_id'] AS customer_id, fitted['product_id'] AS product_id,
       fitted['quantity'] AS quantity, fitted['unit_price'] AS unit_price,
       fitted['unit_price_currency'] AS unit_price_currency, fitted['discount_pct'] AS discount_pct,
       fitted['tax_amount']::DOUBLE AS tax_amount, fitted['channel'] AS channel,
       fitted['coupon_code'] AS coupon_code, rescued
FROM landing_rows
WHERE feed = 'order_items'
