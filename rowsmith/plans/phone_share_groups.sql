-- Households: phones linked transitively by a shared normalized name.
WITH RECURSIVE nodes AS (SELECT DISTINCT phone FROM players),
e AS (SELECT DISTINCT phone, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS nm FROM players
      WHERE name IS NOT NULL AND trim(regexp_replace(lower(name), '\s+', ' ', 'g')) <> ''),
pp AS (SELECT DISTINCT a.phone AS a, b.phone AS b FROM e a JOIN e b USING (nm)),
reach(a, b) AS (SELECT a, b FROM pp UNION SELECT r.a, pp.b FROM reach r JOIN pp ON r.b = pp.a),
comp AS (SELECT a AS phone, min(b) AS group_id, count(DISTINCT b) AS group_size FROM reach GROUP BY a)
SELECT n.phone, coalesce(c.group_id, n.phone) AS group_id, coalesce(c.group_size, 1) AS group_size
FROM nodes n LEFT JOIN comp c USING (phone)
