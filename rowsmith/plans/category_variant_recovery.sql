-- Players matched exactly vs lost to code variants, per normalized rate-card code.
WITH counts AS (SELECT category, count(*) AS players FROM players GROUP BY 1),
card AS (SELECT DISTINCT replace(regexp_replace(upper(Category), '\s', '', 'g'), '-', '_') AS norm, Category FROM payment_categories),
per_code AS (
  SELECT c.category, c.players, c.category IN (SELECT Category FROM payment_categories) AS exact,
         replace(regexp_replace(upper(c.category), '\s', '', 'g'), '-', '_') AS norm
  FROM counts c)
SELECT norm AS code,
       CAST(coalesce(sum(players) FILTER (WHERE exact), 0) AS BIGINT) AS exact_players,
       CAST(coalesce(sum(players) FILTER (WHERE NOT exact), 0) AS BIGINT) AS variant_players,
       coalesce(list_sort(list(category) FILTER (WHERE NOT exact)), []::VARCHAR[]) AS variant_codes
FROM per_code WHERE norm IN (SELECT norm FROM card) GROUP BY norm
