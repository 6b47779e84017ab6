-- Exported label lines.
SELECT coalesce(name, 'null') || ', ' || CASE WHEN "count" = '5' THEN 'High' ELSE 'low' END AS line FROM name_tallies
