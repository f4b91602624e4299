WITH cleaned AS (
    SELECT regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g') AS brand_code,
           trim(brand_name, ' ') AS brand_name,
           CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
                ELSE category_code END AS category_code
    FROM raw_brands
)
SELECT * FROM cleaned
WHERE brand_code <> ''
QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY brand_name, category_code) = 1
