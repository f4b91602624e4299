SELECT g.*,
       f.landed_on <= (SELECT max(landed_on) - 14 FROM raw_order_items) AS in_first_run,
       coalesce(g.transaction_date >= max(g.transaction_date) OVER () - 30, false) AS in_window
FROM gold_order_items g
JOIN first_order_items f ON f.order_id = g.transaction_id AND f.item_seq = g.seq_no
