-- Each name row with the number of score rows of its key.
SELECT n.key, n.value, coalesce(s.c, 0) AS scores
FROM kv_names n LEFT JOIN (SELECT key, count(*) AS c FROM kv_scores GROUP BY key) s USING (key)
