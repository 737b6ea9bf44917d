SELECT DISTINCT server_time_at_create::DATE AS as_of,
       date_trunc('month', as_of)::TIMESTAMP - INTERVAL 1 MONTH AS month_from,
       date_trunc('month', as_of)::TIMESTAMP - INTERVAL 3 MILLISECOND AS month_to,
       '31.12.' || (year(as_of) - 1) AS period_date,
       make_date(year(as_of), 1, 25) AS norm_date,
       make_date(year(as_of), 1, 26) AS vio_day,
       format('01.01.{0} - 31.12.{0}', year(as_of) - 1) AS nrm_prd
FROM status_event
WHERE server_time_at_create IS NOT NULL
