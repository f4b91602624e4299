SELECT p.product_id, p.sku, p.category_code,
       coalesce(c.category_name, 'Not Available') AS category_name,
       p.brand_code,
       coalesce(CASE WHEN c.category_code IS NOT NULL THEN b.brand_name END, 'Not Available') AS brand_name,
       p.* EXCLUDE (product_id, sku, category_code, brand_code)
FROM silver_products p
LEFT JOIN silver_brands b ON b.brand_code = p.brand_code
LEFT JOIN silver_categories c ON c.category_code = b.category_code
