-- Lines delivered more than once.
SELECT source_file, line_no, count(*) AS copies FROM datashare_lines GROUP BY 1, 2 HAVING count(*) >= 2
