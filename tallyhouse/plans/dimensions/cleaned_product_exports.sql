WITH exports AS (
    SELECT 'current' AS export_name, * FROM raw_products
    UNION ALL BY NAME SELECT 'next' AS export_name, * FROM raw_products_next
), texts AS (
    SELECT *,
           trim(replace(weight_grams, 'g', ''), ' ') AS weight_text,
           trim(replace(length_cm, ',', '.'), ' ') AS length_text,
           trim(rating_count, ' ') AS rating_text
    FROM exports
)
SELECT export_name, product_id, sku,
       upper(category_code) AS category_code, upper(brand_code) AS brand_code, color, size,
       CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber'
            ELSE material END AS material,
       CASE WHEN regexp_full_match(weight_text, '-?[0-9]{1,9}') THEN weight_text::INTEGER END AS weight_grams,
       CASE WHEN regexp_full_match(length_text, '-?[0-9]+([.][0-9]+)?') THEN length_text::FLOAT END AS length_cm,
       width_cm, height_cm,
       CASE WHEN regexp_full_match(rating_text, '-?[0-9]{1,9}') THEN abs(rating_text::INTEGER) ELSE 0 END AS rating_count
FROM texts
WHERE product_id IS NOT NULL
