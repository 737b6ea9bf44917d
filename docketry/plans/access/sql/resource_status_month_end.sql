WITH standing AS (
    SELECT first_day::DATE AS report_month, parentdocunids, statuscode
    FROM generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months (first_day)
    JOIN status_event ON server_time_at_create < first_day + INTERVAL 1 MONTH AND statuscode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY first_day, parentdocunids ORDER BY server_time_at_create DESC, id DESC) = 1
)
SELECT report_month, resourcetypecode, statuscode, count(*) AS cards
FROM standing JOIN resource_card ON unid = parentdocunids
GROUP BY ALL
