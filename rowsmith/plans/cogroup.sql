-- Per key, all values of each keyed list, sorted.
WITH keys AS (SELECT key FROM kv_names UNION SELECT key FROM kv_scores),
n AS (SELECT key, list_sort(list(value)) AS names FROM kv_names GROUP BY key),
s AS (SELECT key, list_sort(list(value)) AS scores FROM kv_scores GROUP BY key)
SELECT k.key, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(s.scores, []::INTEGER[]) AS scores
FROM keys k LEFT JOIN n USING (key) LEFT JOIN s USING (key)
