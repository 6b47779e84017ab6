-- One row per player, whatever the case and white space of the name.
SELECT trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS normalized_name, min(name) AS name, age, phone, category, count(*) AS copies
FROM players GROUP BY ALL
