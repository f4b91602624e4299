SELECT strftime(order_dt, '%Y%m%d')::INTEGER AS date_id, return_ts AS return_date, order_dt AS order_date,
       order_id AS transaction_id, reason, (return_ts::DATE - order_dt)::INTEGER AS return_days,
       CASE WHEN return_days <= 15 THEN 1 ELSE 0 END AS within_policy,
       CASE WHEN return_days > 15 THEN 1 ELSE 0 END AS is_late_return
FROM silver_order_returns
