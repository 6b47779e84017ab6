-- Player phones with no team row.
SELECT phone, count(*) AS players FROM players p
WHERE NOT EXISTS (SELECT 1 FROM player_teams t WHERE t.phone = p.phone) GROUP BY phone
