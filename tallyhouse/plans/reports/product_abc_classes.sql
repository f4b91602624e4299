WITH sold AS (
    SELECT p.product_id, coalesce(sum(i.quantity), 0)::BIGINT AS units_sold
    FROM silver_products p
    LEFT JOIN gold_order_items i ON i.product_id = p.product_id AND i.quantity > 0
    GROUP BY p.product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS units_rank, (sum(units_sold) OVER best_first)::BIGINT AS cumulative_units,
           sum(units_sold) OVER () AS all_units
    FROM sold
    WINDOW best_first AS (ORDER BY units_sold DESC, product_id)
)
SELECT * EXCLUDE (all_units),
       CASE WHEN units_sold = 0 THEN 'unsold'
            WHEN 100 * (cumulative_units - units_sold) < 80 * all_units THEN 'A'
            WHEN 100 * (cumulative_units - units_sold) < 95 * all_units THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
