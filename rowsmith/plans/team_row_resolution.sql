-- One directory row per phone with a single city; all rows of the others.
WITH phones AS (
  SELECT phone, count(city) = 0 OR (count(city) = count(*) AND min(city) = max(city)) AS same, min(city) AS city, min(team) AS team
  FROM player_teams GROUP BY phone
)
SELECT phone, city, team FROM phones WHERE same
UNION ALL
SELECT phone, city, team FROM player_teams WHERE phone IN (SELECT phone FROM phones WHERE NOT same)
