-- Each distinct count text with frequency, label and integer reading.
SELECT "count", count(*) AS rows,
       CASE WHEN "count" IS NULL THEN NULL WHEN "count" = '5' THEN 'High' ELSE 'low' END AS label,
       CASE WHEN regexp_full_match(trim("count"), '-?[0-9]+') THEN TRY_CAST(trim("count") AS INTEGER) END AS as_int
FROM name_tallies GROUP BY "count"
