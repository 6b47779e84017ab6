-- Player category codes matching the rate card only after normalization.
WITH pc AS (SELECT category, count(*) AS players FROM players GROUP BY 1),
miss AS (SELECT * FROM pc WHERE NOT EXISTS (SELECT 1 FROM payment_categories c WHERE c.Category = pc.category)),
card AS (SELECT DISTINCT replace(regexp_replace(upper(Category), '\s', '', 'g'), '-', '_') AS norm, Category FROM payment_categories)
SELECT m.category, list_sort(list_distinct(list(c.Category))) AS matches, m.players
FROM miss m JOIN card c ON replace(regexp_replace(upper(m.category), '\s', '', 'g'), '-', '_') = c.norm
GROUP BY m.category, m.players
