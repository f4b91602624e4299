WITH RECURSIVE held(transaction_id, products, last_product, set_size, order_count, all_orders) AS (
    SELECT transaction_id, product_id, product_id, 1, product_orders, all_orders
    FROM basket_contents
    WHERE product_orders >= 10 AND 1000 * product_orders >= all_orders
    UNION ALL
    SELECT h.transaction_id, h.products || ',' || c.product_id, c.product_id, h.set_size + 1,
           count(*) OVER (PARTITION BY h.products, c.product_id) AS holding, h.all_orders
    FROM held h
    JOIN basket_contents c ON c.transaction_id = h.transaction_id AND c.product_id > h.last_product
    QUALIFY holding >= 10 AND 1000 * holding >= h.all_orders
)
SELECT DISTINCT products, set_size, order_count, order_count / all_orders AS support FROM held WHERE set_size > 1
