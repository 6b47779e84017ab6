-- Every row and column of the roster.
SELECT name, age, phone, category FROM players
