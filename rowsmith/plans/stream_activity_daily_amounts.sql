-- Distinct lines and amount per activity day and LOB.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
a AS (SELECT CASE WHEN regexp_full_match(f[4], '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(f[4], '%m-%d-%Y') AS DATE) END AS activity_date, lob, CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(f[5] AS DECIMAL(38,2)) END AS amount FROM data)
SELECT activity_date, lob, count(*) AS lines, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM a WHERE activity_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
