-- The ten keys holding the most values across both lists.
WITH t AS (SELECT key, count(*) AS "values" FROM (SELECT key FROM kv_names UNION ALL SELECT key FROM kv_scores) GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY "values" DESC, key) AS INTEGER) AS rank, key, "values"
FROM t ORDER BY "values" DESC, key LIMIT 10
