-- uses: access_update_lines
SELECT unid, count(*) FILTER (was_reported) AS reported, count(*) AS restated, restated - reported AS added
FROM access_update_lines
GROUP BY unid
HAVING restated <> reported
