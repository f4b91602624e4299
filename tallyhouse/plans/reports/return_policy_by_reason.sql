SELECT reason, count(*) AS return_count, count(*) FILTER (within_policy = 1) AS within_policy_count,
       count(*) FILTER (is_late_return = 1) AS late_count, count(*) - count(return_days) AS undated_count,
       avg(return_days) AS mean_days, median(return_days::DOUBLE) AS median_days
FROM gold_order_returns
GROUP BY reason
