WITH firsts AS (
    SELECT feed, column_name, min(file_name) AS first_file
    FROM (SELECT feed, file_name, unnest(fields) AS column_name FROM landing_records WHERE is_header)
    GROUP BY feed, column_name
), fits AS (
    SELECT c.*, f.file_name = c.first_file AS in_first, f.field,
           regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(field, '-?\d+([.]\d+)?') AS is_double,
           regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) IS NOT NULL AS is_date,
           regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
               AND try_cast(field AS TIMESTAMP) IS NOT NULL AS is_timestamp
    FROM firsts c
    LEFT JOIN landing_fields f ON f.feed = c.feed AND f.field_name = c.column_name
        AND f.field IS NOT NULL AND coalesce(f.cause, '') <> 'surplus_field'
), typed AS (
    SELECT *,
           CASE WHEN bool_and(is_bigint) FILTER (in_first) OVER same THEN 'bigint'
                WHEN bool_and(is_double) FILTER (in_first) OVER same THEN 'double'
                WHEN bool_and(is_date) FILTER (in_first) OVER same THEN 'date'
                WHEN bool_and(is_timestamp) FILTER (in_first) OVER same THEN 'timestamp'
                ELSE 'string' END AS kept_type
    FROM fits
    WINDOW same AS (PARTITION BY feed, column_name)
)
SELECT feed, column_name, first_file, kept_type,
       CASE WHEN bool_and(is_bigint) THEN 'bigint' WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_date) THEN 'date' WHEN bool_and(is_timestamp) THEN 'timestamp'
            ELSE 'string' END AS overall_type,
       count(field) AS value_count,
       count(field) FILTER (NOT CASE kept_type WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double
           WHEN 'date' THEN is_date WHEN 'timestamp' THEN is_timestamp ELSE true END) AS misfit_count
FROM typed
GROUP BY feed, column_name, first_file, kept_type
