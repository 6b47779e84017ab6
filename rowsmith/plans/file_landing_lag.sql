-- Per landed file: dated data lines and their activity-to-landing lag in days.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT * FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
dated AS (
  SELECT source_file,
         date_diff('day', CAST(try_strptime(f[4], '%m-%d-%Y') AS DATE), CAST(timezone('UTC', landed_at) AS DATE)) AS lag
  FROM data WHERE regexp_full_match(f[4], '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(f[4], '%m-%d-%Y') IS NOT NULL)
SELECT source_file, count(*) AS dated_lines, CAST(min(lag) AS INTEGER) AS min_lag_days, avg(lag) AS mean_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 7) AS late_lines
FROM dated GROUP BY source_file
