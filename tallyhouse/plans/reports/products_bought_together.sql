SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * a.all_orders / (a.product_orders * b.product_orders) AS lift
FROM basket_contents a
JOIN basket_contents b ON b.transaction_id = a.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.product_orders, b.product_orders, a.all_orders
HAVING count(*) >= 3
