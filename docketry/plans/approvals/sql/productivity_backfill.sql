-- uses: monthly_signature_lines
SELECT first_day::DATE AS report_month, count(*) AS row_count, count(DISTINCT project_unid) AS projects,
       count(DISTINCT [fio]) FILTER (project_unid IS NOT NULL) AS specialists,
       projects / nullif(specialists, 0) AS projects_per_specialist
FROM generate_series(DATE '2022-12-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months (first_day)
LEFT JOIN monthly_signature_lines AS line ON line.report_month = first_day
GROUP BY first_day
