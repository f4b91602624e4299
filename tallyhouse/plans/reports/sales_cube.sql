SELECT currency, grouping(quarter, channel, category_name, region)::INTEGER AS rolled_up,
       quarter, channel, category_name, region, count(*) AS line_count,
       count(DISTINCT transaction_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS net_sales
FROM star_order_items
GROUP BY currency, CUBE (quarter, channel, category_name, region)
