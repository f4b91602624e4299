SELECT feed, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, null_count / row_count AS null_share
FROM feed_cells
GROUP BY feed, column_name
