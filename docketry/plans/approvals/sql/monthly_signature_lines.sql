-- uses: monthly_confirmed_approvals
-- The access desk's first-level signatures on the confirmed approvals of all months.
SELECT report_month, author_fio AS fio,
       '<A HRef="Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid || '">'
           || author_fio || ' ' || shortpath || '</A>' AS link_plus_fio,
       link1, registration_number, statconfirmdate, mostparentdocunid AS project_unid, created
FROM monthly_confirmed_approvals AS project
JOIN visa ON mostparentdocunid = project.unid AND currentlevel = 1
JOIN org_structure ON acl_staffln = author_ln_edit
WHERE shortpath IN ('ОРВ|СБ|Допуск|Начальник', 'ОРВ|СБ|Допуск|Специалист')
