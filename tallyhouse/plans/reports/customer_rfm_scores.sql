WITH measured AS (
    SELECT customer_id, unit_price_currency AS currency,
           (max(max(transaction_date)) OVER () - max(transaction_date))::INTEGER AS recency_days,
           count(DISTINCT transaction_id) AS order_count, round(sum(net_amount), 2) AS net_spend
    FROM gold_order_items
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND unit_price_currency IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY customer_id, unit_price_currency
)
SELECT *,
       (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY order_count) - 1) // count(*) OVER peers)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY net_spend) - 1) // count(*) OVER peers)::INTEGER AS monetary_score
FROM measured
WINDOW peers AS (PARTITION BY currency)
