SELECT unid, id, resourcetypecode, resourcetypename, resourcename, server_name, count(*) OVER card AS copies,
       count(DISTINCT [resourcetypecode, resourcetypename, resourcename]) OVER card > 1 AS conflicting
FROM resource_card
WHERE trim(unid, ' ') <> ''
WINDOW card AS (PARTITION BY unid)
QUALIFY row_number() OVER (PARTITION BY unid ORDER BY modified DESC NULLS LAST, id DESC) = 1
