WITH files AS (
    SELECT feed, file_name, list(line_text ORDER BY line_id) AS whole_text FROM landing_lines GROUP BY feed, file_name
)
SELECT feed, file_name, min(file_name) OVER (PARTITION BY feed, whole_text) AS original_file,
       len(whole_text) AS line_count
FROM files
QUALIFY file_name <> original_file
