-- Phones used by two or more distinct player records.
WITH d AS (SELECT DISTINCT name, age, phone, category FROM players)
SELECT phone, count(*) AS player_rows, count(DISTINCT name) AS names, count(DISTINCT category) AS categories
FROM d GROUP BY phone HAVING count(*) >= 2
