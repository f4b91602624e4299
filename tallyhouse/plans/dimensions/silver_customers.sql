SELECT customer_id, coalesce(c.phone, 'Not Available') AS phone, country_code, country, state
FROM raw_customers c
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY c.phone, country_code, country, state) = 1
