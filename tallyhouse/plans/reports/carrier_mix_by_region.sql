WITH destinations AS (
    SELECT transaction_id, country, region FROM star_order_items
    QUALIFY seq_no = min(seq_no) OVER (PARTITION BY transaction_id)
)
SELECT country, region, carrier, carrier_group, count(*) AS shipment_rows,
       count(*) FILTER (is_weekend = 1) AS weekend_rows, count(DISTINCT s.transaction_id) AS order_count,
       count(DISTINCT r.transaction_id) AS returned_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY country, region) AS carrier_share
FROM gold_order_shipments s
LEFT JOIN destinations d ON d.transaction_id = s.transaction_id
LEFT JOIN gold_order_returns r ON r.transaction_id = s.transaction_id
GROUP BY country, region, carrier, carrier_group
