-- Records with blank billing numbers filled in where everything else known of the service id agrees on one.
WITH split AS (SELECT string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
named AS (
  SELECT VGT_Datashare_ID AS id, BTN FROM datashare_records
  UNION ALL
  SELECT f[1], f[3] FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'
),
evidence AS (SELECT id, min(BTN) AS btn, count(DISTINCT BTN) AS n FROM named WHERE trim(BTN) <> '' GROUP BY id)
SELECT IngestionDate, VGT_Datashare_ID, LOB, CASE WHEN trim(r.BTN) = '' AND n = 1 THEN e.btn ELSE r.BTN END AS BTN,
  CASE WHEN trim(r.BTN) <> '' THEN 'kept' WHEN n IS NULL THEN 'unknown' WHEN n = 1 THEN 'repaired' ELSE 'disputed' END AS status
FROM datashare_records r LEFT JOIN evidence e ON r.VGT_Datashare_ID = e.id
