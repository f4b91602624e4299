SELECT CASE WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d-\d\d') THEN try_cast(trim(date, ' ') AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(year, ' '), '-?\d{1,9}') THEN year::INTEGER END AS year,
       day_name AS raw_day_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(day_name, ' ')], ' ') AS day_name,
       CASE WHEN regexp_full_match(trim(quarter, ' '), '-?\d{1,9}') THEN quarter::INTEGER END AS quarter_no,
       CASE WHEN regexp_full_match(trim(week_of_year, ' '), '-?\d{1,9}') THEN abs(week_of_year::INTEGER) END AS week_no
FROM raw_calendar
