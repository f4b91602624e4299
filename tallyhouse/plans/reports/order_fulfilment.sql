WITH bought AS (
    SELECT transaction_id, min(transaction_date) AS order_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
           CASE WHEN count(DISTINCT unit_price_currency) = 1 AND bool_and(unit_price_currency IS NOT NULL)
                THEN min(unit_price_currency) END AS currency,
           sum(net_amount) AS amount
    FROM gold_order_items GROUP BY transaction_id
), shipped AS (
    SELECT transaction_id, count(*) AS shipment_count, count(DISTINCT carrier) AS carrier_count
    FROM gold_order_shipments GROUP BY transaction_id
)
SELECT transaction_id, b.order_date, coalesce(b.line_count, 0) AS line_count, units, currency,
       CASE WHEN currency IS NOT NULL THEN amount END AS net_amount,
       coalesce(s.shipment_count, 0) AS shipment_count, coalesce(s.carrier_count, 0) AS carrier_count, return_days,
       CASE WHEN b.line_count IS NULL THEN 'unknown_order' WHEN r.within_policy IS NOT NULL THEN 'returned'
            WHEN s.shipment_count IS NOT NULL THEN 'shipped' ELSE 'open' END AS status
FROM bought b
FULL JOIN shipped s USING (transaction_id)
FULL JOIN gold_order_returns r USING (transaction_id)
