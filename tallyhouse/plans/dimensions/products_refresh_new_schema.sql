SELECT * FROM raw_products WHERE false
UNION ALL BY NAME
SELECT * FROM raw_products_next
