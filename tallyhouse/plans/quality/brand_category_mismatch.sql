SELECT p.product_id, p.brand_code, p.category_code AS product_category_code, own.category_name AS product_category_name,
       b.category_code AS brand_category_code, shown.category_name AS brand_category_name
FROM silver_products p
JOIN silver_brands b ON b.brand_code = p.brand_code
LEFT JOIN silver_categories own ON own.category_code = p.category_code
LEFT JOIN silver_categories shown ON shown.category_code = b.category_code
WHERE p.category_code IS DISTINCT FROM b.category_code
