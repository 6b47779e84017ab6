-- Charges more than three interquartile ranges outside the quartiles of their line of business.
WITH split AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
data AS (SELECT DISTINCT source_file, line_no, f, landed_at FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
charges AS (
  SELECT *, CAST(f[5] AS DECIMAL(14,2)) AS amount
  FROM (SELECT * FROM data WHERE regexp_full_match(f[5], '-?[0-9]{1,12}(\.[0-9]{1,2})?'))
),
ranked AS (
  SELECT source_file, line_no, f[1] AS id, upper(trim(f[2])) AS lob, f[3] AS BTN, amount,
    row_number() OVER (PARTITION BY upper(trim(f[2])) ORDER BY amount) AS place, count(*) OVER (PARTITION BY upper(trim(f[2]))) AS n
  FROM charges
),
usual AS (SELECT lob, max(amount) FILTER (place = (n + 3) // 4) AS q1, max(amount) FILTER (place = (3 * n + 3) // 4) AS q3 FROM ranked GROUP BY lob)
SELECT source_file, line_no, id, lob, BTN, amount, q1, q3 FROM ranked JOIN usual USING (lob)
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)
