-- Rows appended once per distinct well-formed line.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
l AS (SELECT DISTINCT source_file, line_no, f FROM parts)
SELECT source_file, line_no, '03-19-2020' AS IngestionDate, f[1] AS VGT_Datashare_ID, f[2] AS LOB, f[3] AS BTN
FROM l WHERE len(f) >= 3
