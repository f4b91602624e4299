SELECT strftime(order_dt, '%Y%m%d')::INTEGER AS date_id, shipment_id, order_dt AS order_date,
       order_id AS transaction_id, carrier,
       CASE WHEN carrier IN ('ECOMEXPRESS', 'DELHIVERY', 'XPRESSBEES', 'BLUEDART') THEN 'Domestic'
            ELSE 'International' END AS carrier_group,
       strftime(order_dt, '%a') AS order_day_name,
       CASE WHEN isodow(order_dt) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM silver_order_shipments
