WITH known AS (SELECT * FROM gold_order_items WHERE customer_id IS NOT NULL),
overall AS (SELECT count(DISTINCT transaction_id) AS order_count FROM known GROUP BY customer_id),
yearly AS (
    SELECT year(transaction_date)::VARCHAR AS period, count(DISTINCT transaction_id) AS order_count
    FROM known WHERE transaction_date IS NOT NULL GROUP BY period, customer_id
), counted AS (
    SELECT 'all' AS period, count(*) AS customer_count, count(*) FILTER (order_count > 1) AS repeat_customers FROM overall
    UNION ALL SELECT period, count(*), count(*) FILTER (order_count > 1) FROM yearly GROUP BY period
)
SELECT *, repeat_customers / nullif(customer_count, 0) AS repeat_rate FROM counted
