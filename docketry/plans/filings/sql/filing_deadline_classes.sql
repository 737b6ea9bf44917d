SELECT id, type_project, period_date::DATE + 25 AS deadline,
       CASE WHEN confirmed IS NULL THEN 2 WHEN confirmed > deadline THEN 3 ELSE 0 END AS violation_type,
       if(violation_type > 0, '1', NULL) AS severity,
       greatest(coalesce(confirmed, DATE '2024-02-15') - deadline, 0)::INT AS days_late
FROM (SELECT *, nullif(statconfirmdate, TIMESTAMP '1900-01-01')::DATE AS confirmed FROM filing)
WHERE period_date IS NOT NULL
