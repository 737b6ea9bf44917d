-- uses: role_listings
SELECT role.id AS role_id, role.unitname, role.unitpredpr, count(post.id) AS idle_positions
FROM org_structure AS role
LEFT JOIN role_listings AS post ON post.role_unid = role.unid AND post.typeunit = '2'
WHERE role.typeunit = '3' AND role.active = '1' AND trim(role.unid, ' ') <> ''
GROUP BY ALL
HAVING count(*) FILTER (post.active = '1' AND trim(post.personfio, ' ') <> '' AND trim(post.stfuid, ' ') <> '') = 0
