-- Per landed file: rows, distinct lines and their kinds.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
r AS (SELECT source_file, count(*) AS rows FROM datashare_lines GROUP BY 1),
l AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts)
SELECT l.source_file, any_value(r.rows) AS rows, count(*) AS lines,
       count(*) FILTER (WHERE len(f) >= 3 AND f[1] = 'VGT_Datashare_ID') AS headers,
       count(*) FILTER (WHERE value = '') AS blanks,
       count(*) FILTER (WHERE len(f) < 3 AND value <> '') AS short,
       count(*) FILTER (WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID') AS data,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM l JOIN r USING (source_file) GROUP BY l.source_file
