SELECT coalesce(s.category_name, 'Not Available') AS category_name, coalesce(s.brand_name, 'Not Available') AS brand_name,
       count(DISTINCT s.transaction_id) AS order_count, count(DISTINCT r.transaction_id) AS returned_orders,
       count(DISTINCT r.transaction_id) FILTER (is_late_return = 1) AS late_returned_orders,
       returned_orders / order_count AS return_rate
FROM star_order_items s
LEFT JOIN gold_order_returns r ON r.transaction_id = s.transaction_id
GROUP BY 1, 2
