-- Distinct names per key, exactly and case-folded.
SELECT key, count(*) AS rows, count(DISTINCT value) AS distinct_exact, count(DISTINCT lower(value)) AS distinct_folded,
       count(DISTINCT value) - count(DISTINCT lower(value)) AS variants
FROM kv_names GROUP BY key
