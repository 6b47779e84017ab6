-- Base payment owed per category over its rate-card x player pairs.
WITH n AS (SELECT category, count(*) AS n FROM players GROUP BY 1),
pc AS (SELECT Category, CASE WHEN regexp_full_match(replace(trim(Basepayment), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(replace(trim(Basepayment), ',', '') AS DECIMAL(14,2)) END AS amount FROM payment_categories)
SELECT pc.Category, CAST(sum(n.n) AS BIGINT) AS pairs,
       CAST(coalesce(sum(pc.amount * n.n), 0) AS DECIMAL(22,2)) AS payroll,
       CAST(coalesce(sum(CASE WHEN pc.amount IS NULL THEN n.n END), 0) AS BIGINT) AS unpriced
FROM pc JOIN n ON pc.Category = n.category GROUP BY pc.Category
