SELECT * REPLACE (
    try_cast(regexp_extract(order_dt, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_dt,
    upper(replace(trim(carrier, ' '), 'ß', 'ss')) AS carrier)
FROM raw_order_shipments
