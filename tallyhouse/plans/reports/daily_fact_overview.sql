SELECT d.date_id, d.is_weekend,
       (SELECT count(*) FROM gold_order_items i WHERE i.date_id = d.date_id) AS line_count,
       (SELECT count(DISTINCT transaction_id) FROM gold_order_items i WHERE i.date_id = d.date_id) AS order_count,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM gold_order_items i WHERE i.date_id = d.date_id) AS units_sold,
       (SELECT count(*) FROM gold_order_shipments s WHERE s.date_id = d.date_id) AS shipment_rows,
       (SELECT count(*) FROM gold_order_shipments s WHERE s.date_id = d.date_id AND carrier_group = 'Domestic') AS domestic_rows,
       (SELECT count(*) FROM gold_order_returns r WHERE r.date_id = d.date_id) AS return_count,
       (SELECT count(*) FROM gold_order_returns r WHERE r.date_id = d.date_id AND is_late_return = 1) AS late_returns
FROM gold_dim_date d
