-- Raw lines the ingest cannot load as data.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
)
SELECT source_file, line_no, value, timezone('UTC', landed_at) AS landed_at,
       CASE WHEN value = '' THEN 'blank' WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'header' END AS reason
FROM parts WHERE value = '' OR len(f) < 3 OR f[1] = 'VGT_Datashare_ID'
