-- uses: monthly_access_update_lines
SELECT first_day::DATE AS report_month, coalesce(resource_type, 'Документы не найдены') AS resource_type,
       resourcetypename, link, user_name_creator_fio, (unid IS NOT NULL)::INT AS cnt
FROM generate_series(DATE '2022-12-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months (first_day)
LEFT JOIN monthly_access_update_lines ON event_month = first_day
