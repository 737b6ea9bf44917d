WITH durations AS (
    SELECT type_project, date_trunc('month', statconfirmdate)::DATE AS report_month, count(*) AS approvals,
           list_sort(list((epoch_us(statconfirmdate) - epoch_us(created)) // 1000000)) AS sorted
    FROM approval
    WHERE statconfirmdate >= created AND statconfirmdate <> TIMESTAMP '1900-01-01'
    GROUP BY type_project, report_month
)
SELECT type_project, report_month, approvals, sorted[(approvals + 1) // 2] AS median_s,
       sorted[(9 * approvals + 9) // 10] AS p90_s, list_avg(sorted) AS mean_s
FROM durations
