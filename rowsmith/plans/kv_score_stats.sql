-- Count, sum, min, max and mean of the scores of each key.
SELECT key, count(*) AS n, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS mean
FROM kv_scores GROUP BY key
