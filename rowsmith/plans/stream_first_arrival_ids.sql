-- The first landed data line of each id.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID')
SELECT id, first(source_file ORDER BY landed_at, source_file, line_no) AS source_file,
       first(line_no ORDER BY landed_at, source_file, line_no) AS line_no,
       timezone('UTC', min(landed_at)) AS landed_at,
       first(lob ORDER BY landed_at, source_file, line_no) AS LOB,
       first(btn ORDER BY landed_at, source_file, line_no) AS BTN
FROM data GROUP BY id
