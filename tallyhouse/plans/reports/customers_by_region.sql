SELECT region, (row_number() OVER (ORDER BY count(*) DESC, region))::INTEGER AS region_rank, count(*) AS customer_count,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM gold_order_items)) AS buying_customers,
       count(*) / sum(count(*)) OVER () AS customer_share
FROM gold_dim_customers
GROUP BY region
