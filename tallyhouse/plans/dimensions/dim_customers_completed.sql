SELECT customer_id, phone, country_code, country, state, region, false AS is_inferred
FROM gold_dim_customers
UNION ALL
SELECT DISTINCT coalesce(customer_id, '(unknown)') AS member, 'Not Available', NULL, NULL, NULL, 'other', true
FROM gold_order_items
WHERE member NOT IN (SELECT customer_id FROM gold_dim_customers)
