SELECT feed, file_name, line_id,
       map_from_entries(list((field_name, field)) FILTER (cause IS NULL)) AS fitted,
       string_agg(field_name || '=' || field, ';' ORDER BY place) FILTER (cause IS NOT NULL) AS rescued
FROM landing_fields
GROUP BY feed, file_name, line_id
