-- uses: yearly_deadline_lines
WITH details AS (
    SELECT row_number() OVER (
               ORDER BY full_name NULLS FIRST, unid, link_ln NULLS FIRST, predpr NULLS FIRST, filing_unid,
                        filing_link NULLS FIRST, account_number NULLS FIRST, line.registration_number NULLS FIRST,
                        line.statconfirmdate NULLS FIRST, initiator_ln_edit NULLS FIRST, responsible NULLS FIRST
           ) AS row_no,
           '<A HRef="' || link_ln || '">' || full_name || '</A>' AS name_jur, predpr, responsible, account_number,
           coalesce('<A HRef="' || filing_link || '">' || registration_number || '</A>', 'Нет данных')
               AS registration_number,
           coalesce(jur_person_name, 'Нет данных') AS jur_person_name,
           '31.12.2023' AS period_date, '25.01.2024' AS norm_date,
           coalesce(strftime(statconfirmdate, '%d.%m.%Y'), 'Нет данных') AS statconfirmdate,
           violation_type, MAP {1: '3', 2: '1', 3: '1'}[violation_type] AS severity
    FROM yearly_deadline_lines AS line
    WHERE report_year = 2023
), header AS (
    SELECT count(*) FILTER (violation_type > 0) AS qty_vio, count(*) FILTER (violation_type = 0) AS qty_nrm,
           TIMESTAMP '2024-02-15 09:00:00' AS cur_day, DATE '2024-01-26' AS vio_day,
           '01.01.2023 - 31.12.2023' AS nrm_prd
    FROM details
)
SELECT * FROM header LEFT JOIN details ON true
