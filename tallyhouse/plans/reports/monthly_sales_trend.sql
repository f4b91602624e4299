WITH monthly AS (
    SELECT unit_price_currency AS currency, date_trunc('month', transaction_date)::DATE AS month, sum(net_amount) AS net_sales
    FROM gold_order_items
    WHERE transaction_date IS NOT NULL AND net_amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.currency, m.month, m.net_sales,
       sum(o.net_sales) FILTER (date_diff('month', o.month, m.month) = 1) AS previous_month_sales,
       sum(o.net_sales) FILTER (date_diff('month', o.month, m.month) = 12) AS previous_year_sales,
       sum(o.net_sales) FILTER (year(o.month) = year(m.month)) AS year_to_date_sales
FROM monthly m
JOIN monthly o ON o.currency IS NOT DISTINCT FROM m.currency AND o.month <= m.month
GROUP BY m.currency, m.month, m.net_sales
