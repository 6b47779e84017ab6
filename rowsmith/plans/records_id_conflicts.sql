-- Ids whose records disagree on LOB or BTN.
WITH r AS (SELECT * FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'),
v AS (SELECT VGT_Datashare_ID, count(*) AS versions FROM (SELECT DISTINCT VGT_Datashare_ID, LOB, BTN FROM r) GROUP BY 1)
SELECT r.VGT_Datashare_ID, count(*) AS rows, any_value(v.versions) AS versions, list_sort(list_distinct(list(r.LOB))) AS lobs
FROM r JOIN v USING (VGT_Datashare_ID) GROUP BY r.VGT_Datashare_ID HAVING any_value(v.versions) >= 2
