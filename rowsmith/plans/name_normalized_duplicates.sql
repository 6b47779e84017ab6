-- Names on one phone that differ only in case or white space.
WITH d AS (SELECT phone, name, count(*) AS n FROM players WHERE name IS NOT NULL GROUP BY 1, 2),
g AS (SELECT phone, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS normalized_name, list_sort(list(name)) AS variants, sum(n) AS rows
      FROM d GROUP BY 1, 2)
SELECT phone, normalized_name, variants, CAST(rows AS BIGINT) AS rows FROM g WHERE len(variants) >= 2
