SELECT transaction_id, return_days, g.within_policy AS within_policy_before,
       CASE WHEN return_days <= 30 THEN 1 ELSE 0 END AS within_policy,
       CASE WHEN return_days > 30 THEN 1 ELSE 0 END AS is_late_return
FROM gold_order_returns g
