SELECT currency,
       (row_number() OVER (PARTITION BY currency ORDER BY round(sum(net_amount), 2) DESC, brand_name))::INTEGER AS sales_rank,
       brand_name, sum(net_amount) AS net_sales, sum(quantity)::BIGINT AS units_sold
FROM star_order_items
WHERE net_amount IS NOT NULL AND brand_name <> 'Not Available'
GROUP BY currency, brand_name
QUALIFY sales_rank <= 10
