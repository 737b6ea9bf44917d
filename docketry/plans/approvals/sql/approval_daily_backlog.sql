WITH spans AS (
    SELECT type_project, created::DATE AS opens,
           if(statconfirmdate <> TIMESTAMP '1900-01-01', greatest(statconfirmdate::DATE, opens), NULL) AS closes
    FROM approval WHERE created IS NOT NULL
)
SELECT today::DATE AS report_day, type_project,
       count(*) FILTER (opens = today) AS opened, count(*) FILTER (closes = today) AS closed,
       count(*) FILTER (opens <= today AND (closes IS NULL OR closes > today)) AS backlog
FROM spans, generate_series(DATE '2023-01-01', DATE '2024-02-14', INTERVAL 1 DAY) AS calendar (today)
GROUP BY today, type_project
