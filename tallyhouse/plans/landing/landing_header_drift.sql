WITH files AS (
    SELECT feed, file_name, arg_min(fields, line_id) AS own,
           count(*) FILTER (NOT is_header AND line_text <> '') AS data_rows
    FROM landing_records
    GROUP BY feed, file_name
), compared AS (
    SELECT *, first(own) OVER (PARTITION BY feed ORDER BY file_name) AS baseline FROM files
)
SELECT feed, file_name,
       coalesce(array_to_string([n FOR n IN own IF NOT list_contains(baseline, n)], ','), '') AS new_columns,
       coalesce(array_to_string([n FOR n IN baseline IF NOT list_contains(own, n)], ','), '') AS missing_columns,
       [n FOR n, i IN own IF list_contains(baseline, n) AND list_position(own, n) = i]
           <> [n FOR n, i IN baseline IF list_contains(own, n) AND list_position(baseline, n) = i] AS reordered,
       data_rows
FROM compared
WHERE own <> baseline
