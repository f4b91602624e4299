WITH missed AS (
    SELECT date_id, unit_price_currency AS currency, count(*) AS missed_lines, sum(quantity)::BIGINT AS missed_quantity
    FROM lines_by_summary_run
    WHERE NOT in_first_run AND NOT in_window
    GROUP BY ALL
)
SELECT m.date_id, m.currency, coalesce(r.status, 'absent') AS status, m.missed_lines, m.missed_quantity,
       r.total_amount AS stored_amount, s.total_amount AS true_amount
FROM missed m
JOIN daily_summary s ON (s.date_id, s.currency) IS NOT DISTINCT FROM (m.date_id, m.currency)
LEFT JOIN (SELECT *, 'stale' AS status FROM daily_summary_rolling) r
    ON (r.date_id, r.currency) IS NOT DISTINCT FROM (m.date_id, m.currency)
