SELECT r.row_id, r.landed_on, r.order_id, r.item_seq, r.quantity, r.unit_price, r.discount_pct,
       concat_ws(',',
           CASE WHEN r.order_id IS NULL OR r.item_seq IS NULL THEN 'missing_key' END,
           CASE WHEN r.quantity IS NOT NULL AND c.quantity IS NULL THEN 'bad_quantity' END,
           CASE WHEN r.unit_price IS NOT NULL AND c.unit_price IS NULL THEN 'bad_price' END,
           CASE WHEN r.discount_pct IS NOT NULL AND c.discount_pct IS NULL THEN 'bad_discount' END) AS reasons
FROM raw_order_items r
JOIN cleaned_order_items c ON c.row_id = r.row_id
WHERE reasons <> ''
