SELECT * REPLACE (
    try_cast(regexp_extract(order_dt, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS order_dt,
    try_cast(regexp_extract(return_ts, '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d) *$', 1) AS TIMESTAMP) AS return_ts,
    upper(replace(trim(reason, ' '), 'ß', 'ss')) AS reason)
FROM raw_order_returns
