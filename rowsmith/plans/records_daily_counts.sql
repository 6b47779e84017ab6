-- Records and distinct ids per ingestion date.
SELECT CASE WHEN regexp_full_match(IngestionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(IngestionDate, '%m-%d-%Y') AS DATE) END AS ingestion_date, count(*) AS rows, count(DISTINCT VGT_Datashare_ID) AS ids
FROM datashare_records GROUP BY 1
