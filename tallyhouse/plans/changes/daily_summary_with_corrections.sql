SELECT date_id, unit_price_currency AS currency,
       sum(quantity)::BIGINT AS total_quantity, sum(gross_amount) AS total_gross_amount,
       sum(discount_amount)::BIGINT AS total_discount_amount, sum(tax_amount) AS total_tax_amount,
       sum(net_amount) AS total_amount
FROM order_items_upsert_corrections
GROUP BY ALL
