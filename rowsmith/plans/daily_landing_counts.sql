-- Distinct lines, files and rows per UTC landing day.
WITH l AS (SELECT DISTINCT source_file, line_no, landed_at FROM datashare_lines),
r AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS d, count(*) AS rows FROM datashare_lines GROUP BY 1)
SELECT CAST(timezone('UTC', l.landed_at) AS DATE) AS landed_date, count(*) AS lines, count(DISTINCT source_file) AS files,
       any_value(r.rows) AS rows
FROM l JOIN r ON CAST(timezone('UTC', l.landed_at) AS DATE) = r.d GROUP BY 1
