SELECT unit_price_currency AS currency, channel, count(DISTINCT transaction_id) AS order_count,
       sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS net_sales,
       net_sales / nullif(sum(sum(net_amount)) OVER (PARTITION BY unit_price_currency), 0) AS sales_share
FROM gold_order_items
GROUP BY unit_price_currency, channel
