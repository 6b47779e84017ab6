-- Rate-card categories with two or more rows.
SELECT Category, count(*) AS rows, list_sort(list_distinct(list(Basepayment))) AS payments,
       count(DISTINCT Basepayment) >= 2 AS conflicting
FROM payment_categories GROUP BY Category HAVING count(*) >= 2
