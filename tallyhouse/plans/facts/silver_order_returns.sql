WITH unrepeated AS (
    SELECT * FROM cleaned_order_returns
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_dt, return_ts ORDER BY landed_on, row_id) = 1
)
SELECT order_id, order_dt, return_ts, reason
FROM unrepeated
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_on DESC, row_id DESC) = 1
