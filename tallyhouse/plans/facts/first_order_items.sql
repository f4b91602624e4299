SELECT * FROM cleaned_order_items
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY landed_on, row_id) = 1
