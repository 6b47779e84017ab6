-- Phones with two or more team rows.
WITH g AS (SELECT phone, count(*) AS rows, count(DISTINCT city) AS cities FROM player_teams GROUP BY phone HAVING count(*) >= 2),
v AS (SELECT phone, count(*) AS versions FROM (SELECT DISTINCT phone, city, team FROM player_teams) GROUP BY phone)
SELECT g.phone, g.rows, g.cities, v.versions = 1 AS identical FROM g JOIN v USING (phone)
