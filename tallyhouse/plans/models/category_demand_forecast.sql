WITH sold AS (
    SELECT category_code, quantity, max(transaction_date) OVER () AS last_day, transaction_date - last_day AS day_no
    FROM gold_order_items
    JOIN silver_products USING (product_id)
    WHERE transaction_date IS NOT NULL AND quantity > 0 AND category_code IS NOT NULL
), history AS (
    SELECT category_code, last_day, day_no, (day_no + 364) % 7 AS weekday, coalesce(sum(quantity), 0) AS units
    FROM (SELECT *, unnest(range(-363, 1)) AS day_no
          FROM (SELECT DISTINCT category_code, last_day FROM sold WHERE day_no > -364))
    LEFT JOIN sold USING (category_code, last_day, day_no)
    GROUP BY ALL
), weekdays AS (
    SELECT category_code, last_day, weekday, avg(units) AS mean_units, avg(day_no) AS mean_day,
           sum(covar_pop(units, day_no)) OVER same / sum(var_pop(day_no)) OVER same AS slope,
           (sum(sum(units)) OVER same)::BIGINT AS history_units
    FROM history
    GROUP BY category_code, last_day, weekday
    WINDOW same AS (PARTITION BY category_code)
), fitted AS (
    SELECT *, mean_units + slope * (ahead - mean_day) AS units
    FROM weekdays JOIN range(1, 29) future(ahead) ON ahead % 7 = weekday
)
SELECT category_code, last_day + ahead::INTEGER AS forecast_date,
       CASE WHEN units < 0.000001 THEN 0 ELSE units END AS forecast_units, history_units
FROM fitted
