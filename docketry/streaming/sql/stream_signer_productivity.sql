SELECT date_trunc('month', statconfirmdate)::DATE AS report_month, author_ln_edit,
       count(DISTINCT visa.id) AS visas, count(DISTINCT unid) AS projects
FROM approval JOIN visa ON mostparentdocunid = unid
WHERE approval.id IN (FROM approval_index) AND statconfirmdate <> TIMESTAMP '1900-01-01'
  AND currentlevel = 1 AND author_ln_edit IS NOT NULL
GROUP BY ALL
