SELECT approval.id AS approval_id, count(signed.id) AS visas,
       string_agg(author_fio || ' (' || currentlevel || ')', e',\n'
                  ORDER BY currentlevel, signed.created NULLS FIRST, signed.id) AS signers
FROM approval LEFT JOIN (SELECT DISTINCT * FROM visa) AS signed ON mostparentdocunid = unid
GROUP BY approval.id
