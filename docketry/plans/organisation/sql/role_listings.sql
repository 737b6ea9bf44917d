-- Every structure row with each active role whose id its packed list contains.
SELECT role_unid, org_structure.*
FROM (
    SELECT DISTINCT unid AS role_unid FROM org_structure WHERE typeunit = '3' AND active = '1' AND trim(unid, ' ') <> ''
)
JOIN org_structure ON contains(matrixunid, role_unid)
