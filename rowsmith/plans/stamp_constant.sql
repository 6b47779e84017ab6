-- Fields 1-3 of every line, null where the line is shorter, stamped with the ingestion date.
WITH parts AS (
  SELECT CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
)
SELECT '03-19-2020' AS IngestionDate, f[1] AS VGT_Datashare_ID, f[2] AS LOB, f[3] AS BTN FROM parts
