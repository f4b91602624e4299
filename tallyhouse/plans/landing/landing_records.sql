SELECT feed, file_name, line_id, line_text,
       line_id = min(line_id) OVER (PARTITION BY feed, file_name) AS is_header,
       [CASE WHEN regexp_full_match(spelt, '"([^"]|"")*"') THEN replace(spelt[2:-2], '""', '"') ELSE spelt END
        FOR spelt IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM landing_lines
WHERE file_name LIKE '%.csv'
