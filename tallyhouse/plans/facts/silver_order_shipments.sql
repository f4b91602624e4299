SELECT order_id, shipment_id, order_dt, carrier
FROM cleaned_order_shipments
WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, shipment_id ORDER BY landed_on, row_id) = 1
