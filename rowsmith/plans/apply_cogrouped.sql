-- Per-key summary: value counts, most frequent name, score spread.
WITH keys AS (SELECT key FROM kv_names UNION SELECT key FROM kv_scores),
nb AS (SELECT key, value, count(*) AS n FROM kv_names GROUP BY ALL),
a AS (SELECT key, CAST(sum(n) AS BIGINT) AS names, first(value ORDER BY n DESC, value) AS top_name FROM nb GROUP BY key),
b AS (SELECT key, count(*) AS scores, CAST(max(value) AS BIGINT) - min(value) AS score_span FROM kv_scores GROUP BY key)
SELECT k.key, coalesce(a.names, 0) AS names, coalesce(b.scores, 0) AS scores, a.top_name, b.score_span
FROM keys k LEFT JOIN a USING (key) LEFT JOIN b USING (key)
