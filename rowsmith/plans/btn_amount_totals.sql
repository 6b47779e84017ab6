-- Lines, priced lines and amount per non-empty BTN.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
a AS (SELECT btn, CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(f[5] AS DECIMAL(38,2)) END AS amount FROM data WHERE btn <> '')
SELECT btn AS BTN, count(*) AS lines, count(amount) AS priced, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS amount
FROM a GROUP BY btn
