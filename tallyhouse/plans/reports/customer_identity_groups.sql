WITH RECURSIVE numbers AS (
    SELECT DISTINCT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM numbers a JOIN numbers b ON a.digits = b.digits AND trim(a.digits, '0') <> ''
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM numbers
    UNION
    SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
