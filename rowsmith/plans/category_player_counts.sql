-- Players and rate-card rows per exact category text.
SELECT coalesce(p.category, c.Category) AS category, coalesce(p.n, 0) AS players, coalesce(c.m, 0) AS payment_rows
FROM (SELECT category, count(*) AS n FROM players GROUP BY 1) p
FULL JOIN (SELECT Category, count(*) AS m FROM payment_categories GROUP BY 1) c ON p.category = c.Category
