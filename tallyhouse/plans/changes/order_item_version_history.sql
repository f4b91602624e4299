SELECT change_id, order_id, item_seq, commit_version AS valid_from,
       lead(commit_version) OVER per_line AS valid_to, lead(change_type) OVER per_line AS ended_by,
       dt, quantity, unit_price, discount_pct, tax_amount
FROM order_item_changes
WHERE order_id IS NOT NULL AND item_seq IS NOT NULL AND change_type IN ('insert', 'update_postimage', 'delete')
WINDOW per_line AS (PARTITION BY order_id, item_seq ORDER BY commit_version, change_id)
QUALIFY change_type <> 'delete'
