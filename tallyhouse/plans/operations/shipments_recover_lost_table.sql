SELECT * FROM gold_order_shipments
