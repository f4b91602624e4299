SELECT strftime(date, '%Y%m%d')::INTEGER AS date_id, date, year, monthname(date) AS month_name, day_name,
       CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend, quarter, week
FROM silver_calendar
