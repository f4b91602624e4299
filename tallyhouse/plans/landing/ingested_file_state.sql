WITH files AS (
    SELECT feed, file_name, file_name LIKE '%.csv' AS is_taken,
           count(*) FILTER (line_text <> '') - (arg_min(line_text, line_id) <> '')::INTEGER AS data_rows,
           row_number() OVER (PARTITION BY feed ORDER BY file_name) AS place,
           count(*) OVER (PARTITION BY feed) AS file_count
    FROM landing_lines
    GROUP BY feed, file_name
)
SELECT feed, file_name,
       CASE WHEN NOT is_taken THEN NULL WHEN place <= ceil(file_count / 2) THEN 1 ELSE 2 END AS loaded_in_run,
       CASE WHEN is_taken THEN data_rows ELSE 0 END AS rows_loaded
FROM files
