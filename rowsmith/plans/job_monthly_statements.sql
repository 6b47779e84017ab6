-- Charges per billing number and month of landing, with back-dated part and running total.
WITH split AS (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM datashare_lines),
data AS (SELECT DISTINCT source_file, line_no, f, landed_at FROM split WHERE len(f) >= 3 AND f[1] <> 'VGT_Datashare_ID'),
charges AS (
  SELECT *, CAST(f[5] AS DECIMAL(14,2)) AS amount
  FROM (SELECT * FROM data WHERE regexp_full_match(f[5], '-?[0-9]{1,12}(\.[0-9]{1,2})?'))
),
dated AS (
  SELECT f[3] AS BTN, amount, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS month,
    CASE WHEN regexp_full_match(f[4], '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(f[4], '%m-%d-%Y') AS DATE) END AS active
  FROM charges WHERE f[3] <> ''
),
monthly AS (
  SELECT BTN, month, count(*) AS charges, CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
    CAST(coalesce(sum(amount) FILTER (active < month), 0) AS DECIMAL(22,2)) AS back_dated
  FROM dated GROUP BY BTN, month
)
SELECT *, CAST(sum(amount) OVER (PARTITION BY BTN ORDER BY month) AS DECIMAL(22,2)) AS running_total FROM monthly
