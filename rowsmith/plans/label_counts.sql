-- Rows and distinct names per label.
SELECT label, count(*) AS rows, count(DISTINCT name) AS names FROM (SELECT name, CASE WHEN "count" = '5' THEN 'High' ELSE 'low' END AS label FROM name_tallies) GROUP BY label
