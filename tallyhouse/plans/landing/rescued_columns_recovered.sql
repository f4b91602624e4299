SELECT file_name AS source_file,
       any_value(field) FILTER (cause IS NULL AND field_name = 'order_id')::BIGINT AS order_id,
       any_value(field) FILTER (cause IS NULL AND field_name = 'item_seq')::INTEGER AS item_seq,
       coalesce(
           any_value(field) FILTER (cause IS NULL AND field_name = 'channel'),
           arg_min(field, place) FILTER (cause = 'unknown_column' AND lower(field_name) = 'channel')
       ) AS channel,
       arg_min(field, place) FILTER (cause = 'unknown_column' AND lower(field_name) = 'gift_note')
           AS gift_note
FROM landing_fields
WHERE feed = 'order_items'
GROUP BY file_name, line_id
