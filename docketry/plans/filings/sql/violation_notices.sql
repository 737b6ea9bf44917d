-- uses: yearly_deadline_lines, stage_finance_heads
WITH addressed AS (
    SELECT initiator_ln_edit AS recipient, unid, full_name, violation_type
    FROM yearly_deadline_lines WHERE report_year = 2023 AND violation_type > 1
    UNION ALL
    SELECT acl_staffln, unid, full_name, violation_type
    FROM yearly_deadline_lines JOIN stage_finance_heads ON unitpredpr = predpr
    WHERE report_year = 2023 AND violation_type = 1
)
SELECT recipient, count(DISTINCT unid) AS entities, count(DISTINCT unid) FILTER (violation_type = 1) AS not_filed,
       string_agg(DISTINCT full_name, e',\n' ORDER BY full_name) AS entity_names
FROM addressed
WHERE trim(recipient, ' ') <> ''
GROUP BY recipient
