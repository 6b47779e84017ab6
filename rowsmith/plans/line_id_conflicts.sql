-- Service ids whose distinct data lines disagree on LOB or BTN, with the line an upsert keeps.
WITH parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
lines AS (SELECT DISTINCT source_file, line_no, value, landed_at, f FROM parts),
data AS (SELECT *, f[1] AS id, f[2] AS lob, f[3] AS btn FROM lines WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, lob, btn FROM data) GROUP BY id)
SELECT d.id, count(*) AS lines, any_value(v.versions) AS versions, list_sort(list_distinct(list(d.lob))) AS lobs,
       first(d.lob ORDER BY d.landed_at DESC, d.source_file DESC, d.line_no DESC, d.lob DESC, d.btn DESC) AS kept_lob,
       first(d.btn ORDER BY d.landed_at DESC, d.source_file DESC, d.line_no DESC, d.lob DESC, d.btn DESC) AS kept_btn
FROM data d JOIN v USING (id) GROUP BY d.id HAVING any_value(v.versions) >= 2
