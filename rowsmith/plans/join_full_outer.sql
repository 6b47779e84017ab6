-- Rate card x players FULL join by exact category, as formatted lines.
SELECT coalesce(c.Category, p.category) || ', ' || coalesce(c.Basepayment, '') || ', ' ||
       CASE WHEN p.category IS NULL THEN ''
            ELSE coalesce(p.name, 'null') || ', ' || coalesce(p.age, 'null') || ', ' || coalesce(p.phone, 'null') END AS line
FROM payment_categories c FULL JOIN players p ON c.Category = p.category
