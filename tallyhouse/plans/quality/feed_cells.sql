SELECT 'brands' AS feed, * FROM raw_brands UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'categories', * FROM raw_categories UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'customers', * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'calendar', * FROM raw_calendar UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(* EXCLUDE (row_id, landed_on))::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_returns', * FROM (SELECT COLUMNS(* EXCLUDE (row_id, landed_on))::VARCHAR FROM raw_order_returns)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'order_shipments', * FROM (SELECT COLUMNS(* EXCLUDE (row_id, landed_on))::VARCHAR FROM raw_order_shipments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
