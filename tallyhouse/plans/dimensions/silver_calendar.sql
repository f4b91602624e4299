SELECT date, year, day_name,
       coalesce('Q' || quarter_no || '-' || year, '') AS quarter,
       coalesce('W' || week_no || '-' || year, '') AS week
FROM cleaned_calendar_rows
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY year, day_name, quarter_no, week_no) = 1
