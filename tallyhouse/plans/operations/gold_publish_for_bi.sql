WITH last_day AS (
    SELECT max(landed_on) AS landed_on
    FROM (SELECT landed_on FROM raw_order_items UNION ALL SELECT landed_on FROM raw_order_returns
          UNION ALL SELECT landed_on FROM raw_order_shipments)
), publications AS (
    SELECT false AS is_second, landed_on - 14 AS up_to FROM last_day
    UNION ALL SELECT true, landed_on FROM last_day
), lines AS (
    SELECT * EXCLUDE (row_id, landed_on, up_to) FROM cleaned_order_items JOIN publications ON landed_on <= up_to
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_second, order_id, item_seq ORDER BY landed_on DESC, row_id DESC) = 1
), unrepeated AS (
    SELECT * FROM cleaned_order_returns WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_dt, return_ts ORDER BY landed_on, row_id) = 1
), dated AS (
    SELECT 'order_items' AS table_name, is_second, dt AS on_day, quantity AS control,
           to_json((order_id, item_seq, dt, order_ts, customer_id, product_id, quantity, unit_price + 0,
                    unit_price_currency, discount_pct + 0, tax_amount + 0, channel, coupon_code))::VARCHAR AS content
    FROM lines
    UNION ALL
    SELECT 'daily_summary', is_second, dt, sum(quantity),
           to_json((dt, unit_price_currency, sum(quantity), round(sum(quantity * unit_price), 5) + 0,
                    sum(ceil(quantity * unit_price * (discount_pct / 100))) + 0, round(sum(tax_amount), 5) + 0,
                    round(sum(quantity * unit_price - ceil(quantity * unit_price * (discount_pct / 100))
                              + tax_amount), 5) + 0))
    FROM lines GROUP BY is_second, dt, unit_price_currency
    UNION ALL
    SELECT 'order_returns', is_second, order_dt, return_ts::DATE - order_dt,
           to_json((order_id, order_dt, return_ts, reason))
    FROM unrepeated JOIN publications ON landed_on <= up_to
    QUALIFY row_number() OVER (PARTITION BY is_second, order_id ORDER BY landed_on DESC, row_id DESC) = 1
    UNION ALL
    SELECT 'order_shipments', is_second, order_dt, NULL, to_json((order_id, shipment_id))
    FROM cleaned_order_shipments JOIN publications ON landed_on <= up_to
    WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_second, order_id, shipment_id ORDER BY landed_on, row_id) = 1
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, content) = 1 AS differs FROM dated
), dimensions AS (
    SELECT 'dim_products' AS table_name FROM gold_dim_products
    UNION ALL SELECT 'dim_customers' FROM gold_dim_customers
    UNION ALL SELECT 'dim_date' FROM gold_dim_date
)
SELECT table_name, strftime(on_day, '%Y%m')::INTEGER AS month_id,
       count(*) FILTER (NOT is_second) AS rows_before, count(*) FILTER (is_second) AS rows_after,
       count(*) FILTER (is_second) AS key_count, (sum(control) FILTER (is_second))::BIGINT AS control_total,
       bool_or(differs) AS rewritten
FROM compared
GROUP BY ALL
UNION ALL
SELECT table_name, NULL, count(*), count(*), count(*), NULL, true FROM dimensions GROUP BY table_name
