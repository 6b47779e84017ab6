-- Each roster row as one comma-and-space separated line.
SELECT coalesce(name, 'null') || ', ' || coalesce(age, 'null') || ', ' || coalesce(phone, 'null') || ', ' || coalesce(category, 'null') AS line
FROM players
