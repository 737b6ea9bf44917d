WITH standing AS (
    SELECT first_day::DATE AS report_month, equipment.*
    FROM generate_series(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS months (first_day)
    JOIN equipment ON modified < first_day + INTERVAL 1 MONTH AND trim(inventory_number, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY first_day, inventory_number ORDER BY modified DESC, id DESC) = 1
)
SELECT report_month, enterprise_owner_unit, category, count(*) AS units,
       count(*) FILTER (status_unit_name = 'Ремонт') AS in_repair
FROM standing
WHERE coalesce(trim(delete_mark, ' '), '') = ''
GROUP BY ALL
