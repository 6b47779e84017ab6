-- Distinct records without loaded header rows.
SELECT DISTINCT IngestionDate, VGT_Datashare_ID, LOB, BTN FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'
