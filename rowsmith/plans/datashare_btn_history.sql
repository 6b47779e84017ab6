-- Service ids and lines of business seen under each billing number, in time order.
WITH split AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
seen AS (
  SELECT f[3] AS BTN, f[1] AS id, f[2] AS LOB, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, true AS landed
  FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'
  UNION ALL
  SELECT BTN, VGT_Datashare_ID, LOB, CASE WHEN regexp_full_match(IngestionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(IngestionDate, '%m-%d-%Y') AS DATE) END, false
  FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'
),
once AS (
  SELECT BTN, id, LOB, min(day) AS first_seen, max(day) AS last_seen, bool_or(landed) AS in_lines, bool_or(NOT landed) AS in_records
  FROM seen WHERE BTN <> '' GROUP BY BTN, id, LOB
)
SELECT BTN, row_number() OVER (PARTITION BY BTN ORDER BY first_seen NULLS FIRST, id, LOB) AS position, id, LOB, first_seen, last_seen, in_lines, in_records
FROM once
