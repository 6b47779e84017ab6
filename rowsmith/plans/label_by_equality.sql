-- Each name-count row labelled by exact string equality with '5'.
SELECT name, CASE WHEN "count" = '5' THEN 'High' ELSE 'low' END AS label FROM name_tallies
