-- Players per city through phones with exactly one team row.
WITH one AS (SELECT phone, first(city) AS city FROM player_teams GROUP BY phone HAVING count(*) = 1)
SELECT one.city, count(*) AS players, count(DISTINCT p.phone) AS phones FROM players p JOIN one USING (phone) GROUP BY one.city
