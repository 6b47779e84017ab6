-- Distinct data lines whose id is not in the records.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID')
SELECT source_file, line_no, id, timezone('UTC', landed_at) AS landed_at FROM data d
WHERE NOT EXISTS (SELECT 1 FROM datashare_records r WHERE r.VGT_Datashare_ID = d.id)
