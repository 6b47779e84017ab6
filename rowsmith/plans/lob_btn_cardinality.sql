-- Rows, ids and non-empty BTNs per LOB of the records.
SELECT LOB, count(*) AS rows, count(DISTINCT VGT_Datashare_ID) AS ids, count(DISTINCT CASE WHEN BTN <> '' THEN BTN END) AS btns
FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID' GROUP BY LOB
