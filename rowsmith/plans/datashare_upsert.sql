-- The records after merging the newest landed line per id.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
d AS (SELECT * FROM parts WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
w AS (SELECT f[1] AS id,
             first(f[2] ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS lob,
             first(f[3] ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS btn
      FROM d GROUP BY f[1])
SELECT IngestionDate, VGT_Datashare_ID, LOB, BTN FROM datashare_records r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = r.VGT_Datashare_ID)
UNION ALL SELECT '03-19-2020', id, lob, btn FROM w
