WITH items AS (
    SELECT inventory_number, count(*) AS versions, count(*) FILTER (last_version = 1) AS flagged,
           first(id ORDER BY modified DESC NULLS LAST, id DESC) AS newest_id,
           first(last_version ORDER BY modified DESC NULLS LAST, id DESC) AS newest_flag
    FROM equipment
    WHERE trim(inventory_number, ' ') <> ''
    GROUP BY inventory_number
)
SELECT inventory_number,
       CASE flagged WHEN 0 THEN 'none_flagged' WHEN 1 THEN 'outdated_flag' ELSE 'several_flagged' END AS problem,
       versions, flagged, newest_id
FROM items
WHERE flagged <> 1 OR newest_flag IS DISTINCT FROM 1
