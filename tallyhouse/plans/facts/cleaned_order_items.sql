SELECT * REPLACE (
    CASE WHEN quantity = 'Two' THEN 2
         ELSE try_cast(regexp_extract(quantity, '^ *(-?\d{1,9}) *$', 1) AS INTEGER) END AS quantity,
    try_cast(regexp_extract(replace(unit_price, '$', ''), '^ *(-?\d+([.]\d+)?) *$', 1) AS DOUBLE) AS unit_price,
    try_cast(regexp_extract(replace(discount_pct, '%', ''), '^ *(-?\d+([.]\d+)?) *$', 1) AS DOUBLE) AS discount_pct,
    CASE channel WHEN 'web' THEN 'Website' WHEN 'app' THEN 'Mobile' ELSE channel END AS channel,
    lower(trim(coupon_code, ' ')) AS coupon_code)
FROM raw_order_items
