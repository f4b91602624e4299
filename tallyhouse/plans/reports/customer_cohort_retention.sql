WITH visits AS (
    SELECT customer_id, transaction_date,
           date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM gold_order_items
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
