SELECT DISTINCT acl_staffln, personfio, replace(shortpath, '|', '\') AS shortpath, unitpredpr
FROM org_structure AS post
WHERE typeunit = '2' AND active = '1' AND trim(personfio, ' ') <> '' AND trim(stfuid, ' ') <> ''
  AND EXISTS (
      FROM org_structure AS role
      WHERE role.typeunit = '3' AND role.active = '1' AND trim(role.unid, ' ') <> ''
        AND role.unitname = 'Начальник финансово-экономического подразделения'
        AND contains(post.matrixunid, role.unid)
  )
