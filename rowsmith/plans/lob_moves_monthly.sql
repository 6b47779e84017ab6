WITH split AS (SELECT DISTINCT source_file, line_no, landed_at, string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
named AS (
  SELECT f[1] AS id, upper(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS lob, landed_at, source_file, line_no
  FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'
),
compared AS (
  SELECT *, lag(lob) OVER (PARTITION BY id ORDER BY landed_at, source_file, line_no) AS before FROM named WHERE lob NOT IN ('', 'N/A')
)
SELECT date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month, before AS from_lob, lob AS to_lob, count(*) AS moves, count(DISTINCT id) AS ids
FROM compared WHERE before <> lob GROUP BY ALL
