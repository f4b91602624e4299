WITH pairs AS (
    SELECT 'brands' AS feed, 'category_code' AS column_name, category_code AS raw_value,
           CASE category_code WHEN 'GROCERY' THEN 'GRCY' WHEN 'BOOKS' THEN 'BKS' WHEN 'TOYS' THEN 'TOY'
                ELSE category_code END AS clean_value
        FROM raw_brands
    UNION ALL SELECT 'products', 'material', material,
           CASE material WHEN 'Coton' THEN 'Cotton' WHEN 'Alumium' THEN 'Aluminum' WHEN 'Ruber' THEN 'Rubber' ELSE material END
        FROM raw_products
    UNION ALL SELECT 'calendar', 'day_name', raw_day_name, day_name FROM cleaned_calendar_rows
    UNION ALL SELECT 'order_items', 'channel', r.channel, c.channel
        FROM raw_order_items r JOIN cleaned_order_items c USING (row_id)
    UNION ALL SELECT 'order_items', 'coupon_code', r.coupon_code, c.coupon_code
        FROM raw_order_items r JOIN cleaned_order_items c USING (row_id)
    UNION ALL SELECT 'order_returns', 'reason', r.reason, c.reason
        FROM raw_order_returns r JOIN cleaned_order_returns c USING (row_id)
    UNION ALL SELECT 'order_shipments', 'carrier', r.carrier, c.carrier
        FROM raw_order_shipments r JOIN cleaned_order_shipments c USING (row_id)
)
SELECT *, count(*) AS row_count FROM pairs GROUP BY ALL
