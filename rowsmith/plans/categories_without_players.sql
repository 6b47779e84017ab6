-- Rate-card categories no player uses.
SELECT Category, count(*) AS payment_rows FROM payment_categories c
WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.category = c.Category)
GROUP BY Category
