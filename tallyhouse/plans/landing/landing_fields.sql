WITH placed AS (
    SELECT r.feed, r.file_name, r.line_id, h.fields AS header_names,
           unnest(r.fields) AS field, generate_subscripts(r.fields, 1) AS place
    FROM landing_records r
    JOIN landing_records h ON h.is_header AND h.feed = r.feed AND h.file_name = r.file_name
    WHERE NOT r.is_header AND r.line_text <> ''
), named AS (
    SELECT *, coalesce(header_names[place], '_c' || (place - 1)) AS field_name,
           CASE feed
               WHEN 'order_items' THEN ['order_id', 'item_seq', 'dt', 'order_ts', 'customer_id', 'product_id', 'quantity',
                   'unit_price', 'unit_price_currency', 'discount_pct', 'tax_amount', 'channel', 'coupon_code']
               WHEN 'order_returns' THEN ['order_id', 'order_dt', 'return_ts', 'reason']
               WHEN 'order_shipments' THEN ['shipment_id', 'order_id', 'order_dt', 'carrier']
           END AS declared
    FROM placed
)
SELECT feed, file_name, line_id, place, field_name, nullif(field, '') AS field,
       CASE WHEN place > len(header_names) THEN 'surplus_field'
            WHEN NOT list_contains(declared, field_name) OR list_position(header_names, field_name) < place THEN 'unknown_column'
            WHEN NOT CASE
                WHEN field_name IN ('order_id', 'shipment_id')
                    THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN field_name = 'item_seq'
                    THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INTEGER) IS NOT NULL
                WHEN field_name = 'tax_amount' THEN regexp_full_match(field, '-?\d+([.]\d+)?')
                WHEN field_name = 'dt'
                    THEN regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) IS NOT NULL
                WHEN field_name = 'order_ts'
                    THEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND try_cast(field AS TIMESTAMP) IS NOT NULL
                ELSE true END THEN 'wrong_type'
       END AS cause
FROM named
