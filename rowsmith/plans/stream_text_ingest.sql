-- Every distinct landed line with its ingest status and target values.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
l AS (SELECT DISTINCT source_file, line_no, f FROM parts)
SELECT source_file, line_no, CASE WHEN len(f) >= 3 THEN 'appended' ELSE 'quarantined' END AS status,
       CASE WHEN len(f) >= 3 THEN '03-19-2020' END AS IngestionDate,
       CASE WHEN len(f) >= 3 THEN f[1] END AS VGT_Datashare_ID,
       CASE WHEN len(f) >= 3 THEN f[2] END AS LOB,
       CASE WHEN len(f) >= 3 THEN f[3] END AS BTN
FROM l
