-- uses: stage_reporting_entities, yearly_reserve_filings, enterprise_responsible_lists
-- Each entity and year with every filing that names it, or once without one.
SELECT years.report_year, entity.unid, entity.link_ln, predpr, full_name,
       filed.unid AS filing_unid, filed.link_ln AS filing_link, account_number, registration_number,
       jur_person_name, statconfirmdate, initiator_ln_edit,
       if(filed.unid IS NULL, lists.responsible, initiator_fio) AS responsible,
       CASE WHEN statconfirmdate < make_date(years.report_year + 1, 1, 26) THEN 0
            WHEN statconfirmdate IS NOT NULL THEN 3
            WHEN filed.unid IS NOT NULL THEN 2
            ELSE 1 END AS violation_type
FROM stage_reporting_entities AS entity
JOIN (VALUES (2020), (2021), (2022), (2023)) AS years (report_year) ON true
LEFT JOIN yearly_reserve_filings AS filed ON jur_person_name = full_name AND filed.report_year = years.report_year
LEFT JOIN enterprise_responsible_lists AS lists ON unitpredpr = predpr
