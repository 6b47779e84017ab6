-- Line counts of the four join types from per-category counts.
WITH n AS (SELECT category AS k, count(*) AS n FROM players GROUP BY 1),
m AS (SELECT Category AS k, count(*) AS m FROM payment_categories GROUP BY 1),
j AS (SELECT m.m, n.n FROM m FULL JOIN n ON m.k = n.k),
t AS (SELECT coalesce(sum(m * n), 0) AS i,
             coalesce(sum(CASE WHEN n IS NULL THEN m END), 0) AS lo,
             coalesce(sum(CASE WHEN m IS NULL THEN n END), 0) AS ro FROM j)
SELECT 'inner' AS join_type, CAST(i AS BIGINT) AS lines FROM t
UNION ALL SELECT 'left', CAST(i + lo AS BIGINT) FROM t
UNION ALL SELECT 'right', CAST(i + ro AS BIGINT) FROM t
UNION ALL SELECT 'full', CAST(i + lo + ro AS BIGINT) FROM t
