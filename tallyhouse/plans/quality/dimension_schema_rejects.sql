WITH checked AS (
    SELECT feed, column_name, cell AS raw_value, CASE
        WHEN feed || '.' || column_name IN
                ('brands.brand_code', 'categories.category_code', 'customers.customer_id', 'products.product_id')
            AND cell IS NULL THEN 'missing_key'
        WHEN feed || '.' || column_name IN
                ('calendar.year', 'calendar.quarter', 'calendar.week_of_year', 'products.rating_count')
            AND NOT regexp_full_match(cell, ' *-?\d{1,9} *') THEN 'not_integer'
        WHEN feed || '.' || column_name = 'calendar.date' AND cell IS NOT NULL
            AND try_cast(regexp_extract(cell, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL THEN 'not_date'
        END AS rule
    FROM feed_cells
)
SELECT feed, column_name, rule, raw_value, count(*) AS row_count FROM checked WHERE rule IS NOT NULL GROUP BY ALL
