-- Every player with its lookup status and, when exported, its line.
WITH t AS (SELECT phone, count(*) AS n, first(city) AS city FROM player_teams GROUP BY phone)
SELECT p.phone,
       CASE WHEN t.n IS NULL THEN 'no_team' WHEN t.n > 1 THEN 'many_teams' WHEN t.city IS NULL THEN 'null_city' ELSE 'exported' END AS status,
       CASE WHEN t.n = 1 AND t.city IS NOT NULL
            THEN p.phone || ', ' || t.city || ', ' || coalesce(p.name, 'null') || ', ' || coalesce(p.age, 'null') END AS line
FROM players p LEFT JOIN t USING (phone)
