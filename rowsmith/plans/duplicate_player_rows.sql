-- Roster rows occurring two or more times.
SELECT name, age, phone, category, count(*) AS copies FROM players GROUP BY ALL HAVING count(*) >= 2
