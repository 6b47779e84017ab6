-- Each rate-card row with its plain-integer flag and lenient amount.
SELECT Category, Basepayment, coalesce(regexp_full_match(Basepayment, '[0-9]+'), false) AS plain,
       CASE WHEN regexp_full_match(replace(trim(Basepayment), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(replace(trim(Basepayment), ',', '') AS DECIMAL(14,2)) END AS amount
FROM payment_categories
