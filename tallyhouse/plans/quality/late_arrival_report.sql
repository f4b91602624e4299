SELECT (landed_on - dt)::INTEGER AS delay_days, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM first_order_items
WHERE dt IS NOT NULL
GROUP BY delay_days
