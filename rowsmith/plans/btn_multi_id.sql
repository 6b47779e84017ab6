-- BTNs shared by two or more ids.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID')
SELECT btn AS BTN, count(DISTINCT id) AS ids, count(*) AS lines, list_sort(list_distinct(list(lob))) AS lobs
FROM data WHERE btn <> '' GROUP BY btn HAVING count(DISTINCT id) >= 2
