SELECT file_name AS source_file, fitted['order_id']::BIGINT AS order_id, fitted['order_dt'] AS order_dt,
       fitted['return_ts'] AS return_ts, fitted['reason'] AS reason, rescued
FROM landing_rows
WHERE feed = 'order_returns'
