WITH keyed_lines AS (SELECT order_id || '|' || item_seq AS record_key, * FROM silver_order_items)
SELECT 'negative_rating' AS rule, product_id AS record_key, try_cast(rating_count AS DOUBLE) AS bad_value
    FROM raw_products WHERE regexp_full_match(rating_count, ' *-\d{1,9} *') AND bad_value < 0
UNION ALL SELECT 'quantity_not_positive', record_key, quantity FROM keyed_lines WHERE quantity <= 0
UNION ALL SELECT 'negative_price', record_key, unit_price FROM keyed_lines WHERE unit_price < 0
UNION ALL SELECT 'discount_out_of_range', record_key, discount_pct FROM keyed_lines WHERE discount_pct < 0 OR discount_pct > 100
UNION ALL SELECT 'negative_tax', record_key, tax_amount FROM keyed_lines WHERE tax_amount < 0
UNION ALL SELECT 'return_before_order', transaction_id::VARCHAR, return_days FROM gold_order_returns WHERE return_days < 0
