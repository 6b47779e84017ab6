-- Key, then each name and each score, every value followed by a comma.
WITH keys AS (SELECT key FROM kv_names UNION SELECT key FROM kv_scores),
n AS (SELECT key, string_agg(value || ',', '' ORDER BY value) AS vals FROM kv_names GROUP BY key),
s AS (SELECT key, string_agg(CAST(value AS VARCHAR) || ',', '' ORDER BY value) AS vals FROM kv_scores GROUP BY key)
SELECT k.key || ',' || coalesce(n.vals, '') || coalesce(s.vals, '') AS line
FROM keys k LEFT JOIN n USING (key) LEFT JOIN s USING (key)
