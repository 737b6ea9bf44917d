-- uses: monthly_signature_lines
WITH lines AS (
    SELECT *, row_number() OVER (
        ORDER BY created NULLS LAST, fio NULLS FIRST, link_plus_fio NULLS FIRST, link1 NULLS FIRST,
                 registration_number NULLS FIRST, statconfirmdate, project_unid
    ) AS turn
    FROM monthly_signature_lines WHERE report_month = DATE '2024-01-01'
), flagged AS (
    SELECT if(turn IS NULL, 'Докусменты не найдены', fio) AS fio, link_plus_fio,
           coalesce(turn = min(turn) OVER (PARTITION BY project_unid), false)::INT AS cnt,
           coalesce(turn = min(turn) OVER (PARTITION BY lines.fio), false)::INT AS cnt2,
           link1, registration_number, statconfirmdate, project_unid
    FROM (VALUES (1)) LEFT JOIN lines ON true
)
SELECT * EXCLUDE (project_unid), (sum(cnt) OVER (PARTITION BY fio))::BIGINT AS person_projects,
       (sum(cnt) OVER ())::BIGINT AS total_projects, project_unid
FROM flagged
