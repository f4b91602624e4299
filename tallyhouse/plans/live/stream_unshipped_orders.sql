WITH waiting AS (
    SELECT order_id, min(landed_on) AS first_landed_on, min(landed_on) + 7 AS deadline
    FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT * FROM waiting w
WHERE deadline < greatest((SELECT max(landed_on) FROM raw_order_items), (SELECT max(landed_on) FROM raw_order_shipments))
  AND NOT EXISTS (SELECT 1 FROM raw_order_shipments s WHERE s.order_id = w.order_id AND s.landed_on <= w.deadline)
