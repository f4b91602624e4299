WITH first_headers AS (
    SELECT feed, arg_min(fields, file_name) AS header_names FROM landing_records
    WHERE is_header AND feed IN ('order_items', 'order_returns', 'order_shipments')
    GROUP BY feed
), kept AS (
    SELECT feed, column_name AS field_name, kept_type, list_position(header_names, column_name) AS kept_place
    FROM landing_schema_inference JOIN first_headers USING (feed)
    WHERE list_contains(header_names, column_name)
), stored AS (
    SELECT feed, file_name, line_id, field_name, field,
           CASE WHEN cause IS DISTINCT FROM 'surplus_field'
                 AND place = min(place) OVER (PARTITION BY line_id, field_name) THEN CASE kept_type
               WHEN 'string' THEN field
               WHEN 'bigint' THEN try_cast(regexp_extract(field, '^-?\d+$') AS BIGINT)::VARCHAR
               WHEN 'double' THEN regexp_replace(
                   printf('%.9f', try_cast(regexp_extract(field, '^-?\d+([.]\d+)?$') AS DOUBLE)), '[.]?0*$', '')
               WHEN 'date' THEN try_cast(regexp_extract(field, '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
               WHEN 'timestamp' THEN try_cast(
                   regexp_extract(field, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)::VARCHAR
           END END AS plain
    FROM landing_fields JOIN first_headers USING (feed) LEFT JOIN kept USING (feed, field_name)
), bronze AS (
    SELECT feed, file_name, line_id, bool_or(field IS NOT NULL AND plain IS NULL) AS has_rescued,
           map_from_entries(list((field_name, plain)) FILTER (plain IS NOT NULL)) AS cells
    FROM stored
    GROUP BY feed, file_name, line_id
), cleaned AS (
    SELECT feed, line_id, row_number() OVER (ORDER BY file_name, line_id) AS arrival,
           try_cast(regexp_extract(cells['order_id'], '^-?\d+$') AS BIGINT) AS order_id,
           CASE feed WHEN 'order_items' THEN try_cast(regexp_extract(cells['item_seq'], '^-?\d+$') AS INTEGER)
                     WHEN 'order_shipments' THEN try_cast(regexp_extract(cells['shipment_id'], '^-?\d+$') AS BIGINT)
                     ELSE 0 END AS within_order,
           try_cast(regexp_extract(CASE feed WHEN 'order_items' THEN cells['dt'] ELSE trim(cells['order_dt'], ' ') END,
                                   '^\d{4}-\d\d-\d\d$') AS DATE) AS order_day,
           try_cast(regexp_extract(cells['return_ts'], '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d) *$', 1)
                    AS TIMESTAMP) AS return_ts,
           CASE WHEN feed <> 'order_items' THEN NULL WHEN cells['quantity'] = 'Two' THEN 2
                ELSE try_cast(regexp_extract(cells['quantity'], '^ *(-?\d{1,9}) *$', 1) AS INTEGER) END AS quantity,
           regexp_full_match(replace(cells['unit_price'], '$', ''), ' *-?\d+([.]\d+)? *')
               AND regexp_full_match(replace(cells['discount_pct'], '%', ''), ' *-?\d+([.]\d+)? *')
               AND regexp_full_match(cells['tax_amount'], '-?\d+([.]\d+)?') AS has_prices
    FROM bronze
), unrepeated AS (
    SELECT * FROM cleaned WHERE order_id IS NOT NULL AND within_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, order_id, within_order, order_day, return_ts ORDER BY arrival) = 1
), gold AS (
    SELECT * FROM unrepeated
    QUALIFY row_number() OVER (PARTITION BY feed, order_id, within_order
                               ORDER BY CASE feed WHEN 'order_returns' THEN -arrival ELSE arrival END) = 1
)
SELECT feed, file_name AS source_file,
       (SELECT string_agg(kept_type, ',' ORDER BY kept_place) FROM kept WHERE kept.feed = bronze.feed) AS bronze_types,
       count(*) AS bronze_rows, count(*) FILTER (has_rescued) AS rescued_rows, count(order_id) AS gold_rows,
       count(order_day) AS dated_rows, count(quantity) FILTER (has_prices) AS priced_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM bronze LEFT JOIN gold USING (feed, line_id)
GROUP BY bronze.feed, file_name
