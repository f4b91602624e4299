WITH remaining AS (
    SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_id, unit_price_currency AS currency, quantity, tax_amount,
           quantity * unit_price AS gross, ceil(gross * (discount_pct / 100)) AS discount, true AS is_after
    FROM cleaned_order_items
    WHERE order_id IS NOT NULL AND item_seq IS NOT NULL
      AND landed_on NOT BETWEEN DATE '2025-12-08' AND DATE '2025-12-14'
    QUALIFY row_number() OVER (PARTITION BY order_id, item_seq ORDER BY landed_on, row_id) = 1
), both_states AS (
    SELECT * FROM remaining
    UNION ALL BY NAME SELECT date_id, unit_price_currency AS currency, false AS is_after FROM gold_order_items
)
SELECT date_id, currency, count(*) FILTER (NOT is_after) AS lines_before,
       count(*) FILTER (is_after) AS lines_after, bool_or(is_after) AS in_summary,
       sum(quantity)::BIGINT AS total_quantity, sum(gross) AS total_gross_amount,
       sum(discount)::BIGINT AS total_discount_amount, sum(tax_amount) AS total_tax_amount,
       sum(gross - discount + tax_amount) AS total_amount
FROM both_states
GROUP BY date_id, currency
