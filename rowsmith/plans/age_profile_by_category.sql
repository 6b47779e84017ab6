-- Valid, invalid and null ages per category.
WITH a AS (SELECT category, age, CASE WHEN regexp_full_match(trim(age), '[0-9]+') AND TRY_CAST(trim(age) AS HUGEINT) <= 120 THEN CAST(trim(age) AS INTEGER) END AS v FROM players)
SELECT category, count(*) AS rows, count(v) AS valid, count(*) FILTER (WHERE age IS NULL) AS nulls,
       count(*) - count(v) - count(*) FILTER (WHERE age IS NULL) AS invalid,
       min(v) AS min_age, max(v) AS max_age, avg(v) AS mean_age
FROM a GROUP BY category
