-- uses: role_listings
WITH RECURSIVE held (acl_staffln, role_unid, hops) USING KEY (acl_staffln, role_unid) AS (
    SELECT DISTINCT acl_staffln, role_unid, 1 FROM role_listings
    WHERE typeunit = '2' AND active = '1' AND trim(acl_staffln, ' ') <> ''
    UNION ALL
    SELECT DISTINCT held.acl_staffln, listing.role_unid, held.hops + 1
    FROM held
    JOIN role_listings AS listing ON listing.unid = held.role_unid AND listing.typeunit = '3' AND listing.active = '1'
    ANTI JOIN recurring.held AS known ON known.acl_staffln = held.acl_staffln AND known.role_unid = listing.role_unid
)
SELECT * FROM held
