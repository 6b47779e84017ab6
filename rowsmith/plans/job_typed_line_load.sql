WITH once AS (SELECT DISTINCT source_file, line_no, value FROM datashare_lines),
quoted AS (SELECT *, regexp_full_match(value, '(?s)(?:[^",]*|"(?:[^"]|"")*")(?:,(?:[^",]*|"(?:[^"]|"")*"))*') AS ok FROM once),
raw AS (SELECT *, CASE WHEN ok THEN regexp_extract_all(value || ',', '(?s)([^",]*|"(?:[^"]|"")*"),', 1) END AS r FROM quoted),
plain AS (SELECT *, list_transform(r, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS p FROM raw),
cut AS (SELECT *, p[1:coalesce(list_max(list_filter(range(1, len(p) + 1), lambda i: p[i] <> '')), 0)] AS f FROM plain),
typed AS (
  SELECT *, nullif(f[4], '') AS d4, nullif(f[5], '') AS d5,
    CASE WHEN regexp_full_match(f[4], '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(f[4], '%m-%d-%Y')::DATE END AS day,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]{1,12}([.][0-9]{1,2})?') THEN f[5]::DECIMAL(14, 2) END AS sum
  FROM cut WHERE NOT coalesce(len(f) >= 3 AND f[1] = 'VGT_Datashare_ID', false)
),
judged AS (
  SELECT *, CASE WHEN NOT ok THEN 'bad_quotes' WHEN len(f) < 3 THEN 'too_few_fields' WHEN d4 IS NOT NULL AND day IS NULL THEN 'bad_date'
    WHEN d5 IS NOT NULL AND sum IS NULL THEN 'bad_amount' ELSE 'loaded' END AS status
  FROM typed
)
SELECT source_file, line_no, status, CASE WHEN status = 'loaded' THEN f[1] END AS id, CASE WHEN status = 'loaded' THEN f[2] END AS LOB, CASE WHEN status = 'loaded' THEN f[3] END AS BTN,
  CASE WHEN status = 'loaded' THEN day END AS activity_date, CASE WHEN status = 'loaded' THEN sum END AS amount, CASE WHEN status = 'loaded' THEN nullif(f[6], '') END AS notes
FROM judged
