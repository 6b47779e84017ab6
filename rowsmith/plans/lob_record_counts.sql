-- Distinct data lines and ids per LOB text.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID')
SELECT lob, count(*) AS lines, count(DISTINCT id) AS ids FROM data GROUP BY lob
