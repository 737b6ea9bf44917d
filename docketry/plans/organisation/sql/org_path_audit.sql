SELECT child.id,
       CASE WHEN count(parent.id) = 0 THEN 'unknown_parent'
            WHEN trim(child.shortpath, ' ') <> '' THEN 'other_path'
            ELSE 'no_path' END AS problem,
       child.shortpath, min(parent.shortpath) AS parent_path
FROM org_structure AS child
LEFT JOIN org_structure AS parent ON parent.unid = child.parentdocunid AND parent.typeunit = '1'
WHERE trim(child.parentdocunid, ' ') <> ''
GROUP BY child.id, child.shortpath
HAVING count(*) FILTER (parent.shortpath = regexp_replace(child.shortpath, '\|?[^|]*$', '')) = 0
