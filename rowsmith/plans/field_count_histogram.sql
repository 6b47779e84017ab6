-- Rows per field count under the split rule.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
)
SELECT CAST(len(f) AS INTEGER) AS fields, count(*) AS rows, len(f) >= 3 AS loadable FROM parts GROUP BY len(f)
