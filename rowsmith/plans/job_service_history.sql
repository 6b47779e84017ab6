WITH split AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
seen AS (
  SELECT VGT_Datashare_ID AS id, LOB, BTN, 0 AS landed, LOB AS o1, BTN AS o2, 0 AS o3,
    CASE WHEN regexp_full_match(IngestionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(IngestionDate, '%m-%d-%Y') END AS seen_at
  FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'
  UNION ALL
  SELECT f[1], f[2], f[3], 1, source_file, '', line_no, landed_at AT TIME ZONE 'UTC' FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'
),
compared AS (
  SELECT *, row_number() OVER w AS n, lag((LOB, BTN)) OVER w AS before FROM seen
  WINDOW w AS (PARTITION BY id ORDER BY seen_at NULLS FIRST, landed, o1, o2, o3)
)
SELECT id, row_number() OVER w AS version, LOB, BTN, seen_at AS valid_from, lead(seen_at) OVER w AS valid_to, lead(n) OVER w IS NULL AS current
FROM compared WHERE before IS NULL OR before IS DISTINCT FROM (LOB, BTN)
WINDOW w AS (PARTITION BY id ORDER BY n)
