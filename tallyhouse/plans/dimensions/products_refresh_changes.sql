WITH kept AS (
    SELECT * EXCLUDE (size) FROM cleaned_product_exports
    QUALIFY row_number() OVER (
        PARTITION BY export_name, product_id
        ORDER BY sku, category_code, brand_code, color, material, weight_grams, length_cm,
                 width_cm, height_cm, rating_count) = 1
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM kept)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_name, product_id))))
), compared AS (
    SELECT product_id, column_name,
           bool_or(export_name = 'current') AS was_there, bool_or(export_name = 'next') AS is_there,
           min(cell) FILTER (export_name = 'current') IS DISTINCT FROM (min(cell) FILTER (export_name = 'next')) AS differs
    FROM cells
    GROUP BY product_id, column_name
)
SELECT product_id,
       CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN was_there AND is_there THEN string_agg(column_name, ',' ORDER BY column_name) END AS changed_columns
FROM compared
WHERE differs
GROUP BY product_id, was_there, is_there
