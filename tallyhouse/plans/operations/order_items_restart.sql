SELECT date_trunc('month', r.dt)::DATE AS month, count(*) AS bronze_rows, count(f.row_id) AS silver_rows,
       count(f.row_id) AS change_rows, count(f.row_id) AS gold_rows, sum(f.quantity)::BIGINT AS gold_quantity
FROM raw_order_items r
LEFT JOIN first_order_items f ON f.row_id = r.row_id
GROUP BY 1
