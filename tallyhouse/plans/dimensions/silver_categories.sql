SELECT upper(category_code) AS category_code, min(category_name) AS category_name
FROM raw_categories
WHERE category_code IS NOT NULL
GROUP BY 1
