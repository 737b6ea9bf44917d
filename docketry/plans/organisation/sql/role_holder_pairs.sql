-- uses: role_listings
SELECT role_unid, id AS position_id, acl_staffln, unitpredpr, count(*) OVER (PARTITION BY role_unid) AS role_positions
FROM role_listings
WHERE typeunit = '2' AND active = '1'
