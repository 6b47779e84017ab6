-- Players per team through phones with exactly one team row.
WITH one AS (SELECT phone, first(team) AS team FROM player_teams GROUP BY phone HAVING count(*) = 1)
SELECT one.team, count(*) AS players, count(DISTINCT p.category) AS categories FROM players p JOIN one USING (phone) GROUP BY one.team
