-- Data lines landed more than 7 days after their activity date.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
a AS (SELECT source_file, line_no, id, CASE WHEN regexp_full_match(f[4], '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(f[4], '%m-%d-%Y') AS DATE) END AS activity_date, landed_at FROM data)
SELECT source_file, line_no, id, activity_date, timezone('UTC', landed_at) AS landed_at,
       CAST(date_diff('day', activity_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS lag_days
FROM a WHERE activity_date IS NOT NULL AND date_diff('day', activity_date, CAST(timezone('UTC', landed_at) AS DATE)) > 7
