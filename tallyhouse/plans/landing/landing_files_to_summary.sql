WITH firsts AS (
    SELECT dt, unit_price_currency, tax_amount,
           CASE WHEN quantity = 'Two' THEN 2
                ELSE try_cast(regexp_extract(quantity, '^ *(-?\d{1,9}) *$', 1) AS INTEGER) END AS units,
           try_cast(regexp_extract(replace(unit_price, '$', ''), '^ *(-?\d+([.]\d+)?) *$', 1) AS DOUBLE) AS price,
           try_cast(regexp_extract(replace(discount_pct, '%', ''), '^ *(-?\d+([.]\d+)?) *$', 1) AS DOUBLE) AS rate
    FROM landed_order_items
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY source_file, line_id) = 1
), priced AS (
    SELECT *, units * price AS gross, ceil(units * price * (rate / 100)) AS discount FROM firsts
)
SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_id, unit_price_currency AS currency,
       sum(units)::BIGINT AS total_quantity, sum(gross) AS total_gross_amount,
       sum(discount)::BIGINT AS total_discount_amount, sum(tax_amount) AS total_tax_amount,
       sum(gross - discount + tax_amount) AS total_amount
FROM priced
GROUP BY dt, unit_price_currency
