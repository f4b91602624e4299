WITH live AS (
    SELECT c.*, c.quantity * c.unit_price AS gross, ceil(c.quantity * c.unit_price * (c.discount_pct / 100)) AS discount
    FROM order_item_changes c
    JOIN order_item_version_history h ON h.change_id = c.change_id AND h.valid_to IS NULL
)
SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_id, unit_price_currency AS currency,
       sum(quantity)::BIGINT AS total_quantity, sum(gross) AS total_gross_amount,
       sum(discount)::BIGINT AS total_discount_amount, sum(tax_amount) AS total_tax_amount,
       sum(gross - discount + tax_amount) AS total_amount
FROM live
GROUP BY dt, unit_price_currency
