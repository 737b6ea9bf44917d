-- uses: counted_document_types, stage_confirmed_approvals
SELECT unid AS project_unid,
       bool_or(approval.id NOT IN (FROM approval_index)) AS not_indexed,
       bool_or(type_project NOT IN (FROM counted_document_types)) AS type_misspelled,
       count(DISTINCT visa.id) AS visas
FROM approval
ANTI JOIN stage_confirmed_approvals USING (unid)
JOIN visa ON mostparentdocunid = unid AND currentlevel = 1
WHERE statconfirmdate BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-01-31 23:59:59.997'
  AND upper(rtrim(type_project, ' ')) IN (SELECT upper(type_project) FROM counted_document_types)
  AND author_ln_edit IN (
      SELECT acl_staffln FROM org_structure WHERE shortpath IN ('ОРВ|СБ|Допуск|Начальник', 'ОРВ|СБ|Допуск|Специалист')
  )
GROUP BY unid
