SELECT date_trunc('hour', transaction_ts) AS hour_start, unit_price_currency AS currency, count(*) AS line_count,
       sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS net_sales
FROM gold_order_items
WHERE transaction_ts IS NOT NULL
GROUP BY ALL
