WITH stated AS (
    SELECT 'order_returns' AS feed, transaction_id, order_date FROM gold_order_returns
    UNION ALL
    SELECT 'order_shipments', transaction_id, order_date FROM gold_order_shipments
), ordered AS (
    SELECT transaction_id, min(transaction_date) AS first_line_date,
           max(transaction_date) AS last_line_date
    FROM gold_order_items
    GROUP BY ALL
)
SELECT feed, transaction_id, order_date AS stated_date, first_line_date, last_line_date,
       count(*) AS fact_rows
FROM stated
JOIN ordered USING (transaction_id)
WHERE order_date NOT BETWEEN first_line_date AND last_line_date
GROUP BY ALL
