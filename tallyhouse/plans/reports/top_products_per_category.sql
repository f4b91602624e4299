SELECT quarter, category_name,
       (row_number() OVER (PARTITION BY quarter, category_name ORDER BY sum(quantity) DESC, product_id))::INTEGER AS units_rank,
       product_id, sum(quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS order_count
FROM star_order_items
WHERE quantity IS NOT NULL AND quarter IS NOT NULL AND category_name IS NOT NULL
GROUP BY quarter, category_name, product_id
QUALIFY units_rank <= 5
