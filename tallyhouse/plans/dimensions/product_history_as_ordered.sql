WITH kept AS (
    SELECT * FROM cleaned_product_exports
    QUALIFY row_number() OVER (
        PARTITION BY export_name, product_id
        ORDER BY sku, category_code, brand_code, color, material, weight_grams, length_cm,
                 width_cm, height_cm, rating_count) = 1
), versions AS (
    SELECT kept.*,
           CASE WHEN export_name = 'next' THEN DATE '2025-07-01' END AS valid_from,
           CASE WHEN export_name = 'current' AND change_kind IS NOT NULL THEN DATE '2025-07-01' END AS valid_to
    FROM kept LEFT JOIN products_refresh_changes USING (product_id)
    WHERE export_name = 'current' OR change_kind IS NOT NULL
)
SELECT transaction_id, seq_no, transaction_date, l.product_id, v.product_id IS NOT NULL AS matched,
       valid_from, valid_to, category_code, brand_code, color, material, weight_grams, rating_count
FROM gold_order_items l
LEFT JOIN versions v ON v.product_id = l.product_id
    AND transaction_date >= coalesce(valid_from, DATE '-infinity')
    AND transaction_date < coalesce(valid_to, DATE 'infinity')
