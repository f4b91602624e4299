SELECT row_id, landed_on, order_id, item_seq, quantity, unit_price
FROM raw_order_items
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
QUALIFY coalesce(landed_on - lag(landed_on) OVER (PARTITION BY order_id, item_seq ORDER BY landed_on, row_id) > 7, true)
