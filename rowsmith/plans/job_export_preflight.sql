-- Rows and phones that would make each strict job fail.
WITH phones AS (SELECT phone, count(*) AS n FROM player_teams WHERE phone IS NOT NULL GROUP BY phone),
found(job, "check", violations) AS (
  SELECT 'job_label_export', 'null_count', count(*) FROM name_tallies WHERE "count" IS NULL
  UNION ALL SELECT 'job_text_ingest', 'short_line', count(*) FROM datashare_lines
    WHERE rtrim(value, ',') = '' OR len(string_split(rtrim(value, ','), ',')) < 3
  UNION ALL SELECT 'job_lookup_export', 'no_team', count(DISTINCT phone) FROM players WHERE phone NOT IN (SELECT phone FROM phones)
  UNION ALL SELECT 'job_lookup_export', 'many_teams', count(*) FROM phones WHERE n > 1
  UNION ALL SELECT 'job_lookup_export', 'null_city', count(*) FROM player_teams WHERE city IS NULL
  UNION ALL SELECT 'job_lookup_export', 'null_phone', (SELECT count(*) FROM players WHERE phone IS NULL) + (SELECT count(*) FROM player_teams WHERE phone IS NULL)
  UNION ALL SELECT 'job_four_join_export', 'null_key', (SELECT count(*) FROM payment_categories WHERE Category IS NULL) + (SELECT count(*) FROM players WHERE category IS NULL)
  UNION ALL SELECT 'job_four_join_export', 'null_payment', count(*) FROM payment_categories WHERE Basepayment IS NULL
)
SELECT *, violations = 0 AS passes FROM found
