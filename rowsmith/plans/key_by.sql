-- Players keyed by category with the name, age, phone payload as one string.
SELECT category AS key, coalesce(name, 'null') || ', ' || coalesce(age, 'null') || ', ' || coalesce(phone, 'null') AS payload
FROM players
