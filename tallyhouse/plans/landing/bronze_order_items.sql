SELECT * EXCLUDE (line_id) FROM landed_order_items
