-- The records table after appending every line, stamped.
WITH parts AS (
  SELECT CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
)
SELECT IngestionDate, VGT_Datashare_ID, LOB, BTN FROM datashare_records
UNION ALL
SELECT '03-19-2020', f[1], f[2], f[3] FROM parts
