-- Player rows whose category has no exactly matching rate-card row.
SELECT name, age, phone, category FROM players p
WHERE NOT EXISTS (SELECT 1 FROM payment_categories c WHERE c.Category = p.category)
