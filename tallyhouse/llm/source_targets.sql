-- The sizes and targets that source_mix reports: full sources are set aside until none is over.
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes
    GROUP BY source
), sharing AS (
    SELECT *, 0 AS turn, weight * sum(source_size) OVER () / sum(weight) OVER () AS target FROM sources
    UNION ALL
    SELECT source, source_size, weight, turn + 1,
           CASE WHEN target >= 3 * source_size THEN 3 * source_size
                ELSE target + weight * sum(greatest(target - 3 * source_size, 0)) OVER ()
                     / sum(weight) FILTER (target < 3 * source_size) OVER () END
    FROM sharing
    QUALIFY bool_or(target > 3 * source_size) OVER ()
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN sharing ON sizes.source IS NOT DISTINCT FROM sharing.source
QUALIFY turn = max(turn) OVER ()
