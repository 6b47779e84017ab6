-- Records per line of business, and those more than 90 days older than the latest.
WITH dated AS (
  SELECT LOB, CASE WHEN regexp_full_match(IngestionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(IngestionDate, '%m-%d-%Y') AS DATE) END AS day
  FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'
)
SELECT LOB, count(*) AS "rows", count(*) FILTER (date_diff('day', day, (SELECT max(day) FROM dated)) > 90) AS expired,
  count(*) - count(day) AS undated, min(day) AS oldest
FROM dated GROUP BY LOB
