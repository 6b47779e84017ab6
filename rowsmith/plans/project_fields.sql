-- The roster's name, age and phone.
SELECT name, age, phone FROM players
