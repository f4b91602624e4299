WITH cells AS (
    SELECT 'brands' AS feed, * FROM raw_brands UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'categories', * FROM raw_categories UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customers', * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'calendar', * FROM raw_calendar UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT feed, column_name,
       count(*) AS row_count,
       count(*) - count(nullif(cell, '')) AS null_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM cells
GROUP BY feed, column_name
