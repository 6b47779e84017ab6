-- Accounts: ids connected through shared non-empty BTNs.
WITH RECURSIVE parts AS (
  SELECT *, CASE WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM datashare_lines
),
pairs AS (SELECT f[1] AS id, f[3] AS btn FROM parts WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'
          UNION ALL SELECT VGT_Datashare_ID, BTN FROM datashare_records WHERE VGT_Datashare_ID <> 'VGT_Datashare_ID'),
nodes AS (SELECT DISTINCT id FROM pairs),
e AS (SELECT DISTINCT id, btn FROM pairs WHERE btn <> ''),
pp AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b USING (btn)),
reach(a, b) AS (SELECT a, b FROM pp UNION SELECT r.a, pp.b FROM reach r JOIN pp ON r.b = pp.a),
comp AS (SELECT n.id, coalesce(min(r.b), n.id) AS account_id FROM nodes n LEFT JOIN reach r ON r.a = n.id GROUP BY n.id),
sizes AS (SELECT account_id, count(*) AS ids FROM comp GROUP BY 1),
btns AS (SELECT c.account_id, count(DISTINCT e.btn) AS btns FROM comp c JOIN e USING (id) GROUP BY 1)
SELECT c.id, c.account_id, s.ids, coalesce(b.btns, 0) AS btns
FROM comp c JOIN sizes s USING (account_id) LEFT JOIN btns b USING (account_id)
