SELECT file_name AS source_file, fitted['shipment_id']::BIGINT AS shipment_id, fitted['order_id']::BIGINT AS order_id,
       fitted['order_dt'] AS order_dt, fitted['carrier'] AS carrier, rescued
FROM landing_rows
WHERE feed = 'order_shipments'
