SELECT (dense_rank() OVER (ORDER BY date_id DESC))::INTEGER AS day_rank, *
FROM daily_summary
WHERE date_id IS NOT NULL
QUALIFY day_rank <= 7
