SELECT * EXCLUDE (export_name)
FROM cleaned_product_exports
WHERE export_name = 'current'
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY sku, category_code, brand_code, color, size, material, weight_grams, length_cm,
             width_cm, height_cm, rating_count) = 1
