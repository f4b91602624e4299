SELECT feed, field_name, cause, count(*) AS value_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file, min(field) AS least_value
FROM landing_fields
WHERE cause IS NOT NULL AND field IS NOT NULL AND feed IN ('order_items', 'order_returns', 'order_shipments')
GROUP BY feed, field_name, cause
