-- Team rows whose phone no player uses.
SELECT phone, city, team FROM player_teams t WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.phone = t.phone)
