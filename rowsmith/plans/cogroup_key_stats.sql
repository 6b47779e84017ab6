-- Per key, rows of each list and distinct names.
WITH keys AS (SELECT key FROM kv_names UNION SELECT key FROM kv_scores),
n AS (SELECT key, count(*) AS names, count(DISTINCT value) AS distinct_names FROM kv_names GROUP BY key),
s AS (SELECT key, count(*) AS scores FROM kv_scores GROUP BY key)
SELECT k.key, coalesce(n.names, 0) AS names, coalesce(s.scores, 0) AS scores, coalesce(n.distinct_names, 0) AS distinct_names
FROM keys k LEFT JOIN n USING (key) LEFT JOIN s USING (key)
