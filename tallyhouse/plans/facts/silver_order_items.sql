SELECT * EXCLUDE (row_id, landed_on) FROM first_order_items
