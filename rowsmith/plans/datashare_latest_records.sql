-- One current row per id: latest readable date, then larger LOB, then larger BTN.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(IngestionDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(IngestionDate, '%m-%d-%Y') AS DATE) END AS d FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID')
SELECT first(IngestionDate ORDER BY d IS NOT NULL DESC, d DESC, LOB DESC, BTN DESC, IngestionDate DESC) AS IngestionDate,
       VGT_Datashare_ID,
       first(LOB ORDER BY d IS NOT NULL DESC, d DESC, LOB DESC, BTN DESC, IngestionDate DESC) AS LOB,
       first(BTN ORDER BY d IS NOT NULL DESC, d DESC, LOB DESC, BTN DESC, IngestionDate DESC) AS BTN,
       count(*) AS copies
FROM r GROUP BY VGT_Datashare_ID
