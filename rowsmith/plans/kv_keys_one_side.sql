-- Keys present in only one of the two lists.
WITH n AS (SELECT key, count(*) AS c FROM kv_names GROUP BY key),
s AS (SELECT key, count(*) AS c FROM kv_scores GROUP BY key)
SELECT coalesce(n.key, s.key) AS key, CASE WHEN s.key IS NULL THEN 'names' ELSE 'scores' END AS side,
       coalesce(n.c, s.c) AS "values"
FROM n FULL JOIN s ON n.key = s.key WHERE n.key IS NULL OR s.key IS NULL
