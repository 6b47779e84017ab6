-- Every distinct player with the city and base payment on which all rows agree.
WITH sheet AS (
  SELECT DISTINCT name, age, phone, category FROM players
),
places AS (
  SELECT phone, CASE WHEN count(city) = count(*) AND min(city) = max(city) THEN min(city) END AS city,
    CASE WHEN count(team) = count(*) AND min(team) = max(team) THEN min(team) END AS team
  FROM player_teams GROUP BY phone
),
typed AS (SELECT Category AS category, replace(trim(Basepayment), ',', '') AS t FROM payment_categories),
amounts AS (SELECT category, CASE WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(t AS DECIMAL(14,2)) END AS amount FROM typed),
payments AS (
  SELECT category, CASE WHEN count(amount) = count(*) AND min(amount) = max(amount) THEN min(amount) END AS payment
  FROM amounts GROUP BY category
)
SELECT name, age, phone, category, city, payment, city IS NOT NULL AND payment IS NOT NULL AS complete
FROM sheet LEFT JOIN places USING (phone) LEFT JOIN payments USING (category)
