-- uses: filing_deadline_classes
SELECT unid, count(*) AS copies,
       count(*) FILTER (violation_type = 0) AS on_time,
       count(*) FILTER (violation_type = 2) AS unconfirmed,
       count(*) FILTER (violation_type = 3) AS late,
       min(statconfirmdate) FILTER (violation_type <> 2) AS first_confirmed,
       count(*) FILTER (
           filing.period_date::DATE = DATE '2023-12-31'
           AND filing.type_project = 'Справка-расчет резерва по оплате отпусков для целей бухгалтерского учета'
       ) > 0 AS is_current_statement
FROM filing JOIN filing_deadline_classes USING (id)
WHERE trim(unid, ' ') <> ''
GROUP BY unid
HAVING count(DISTINCT violation_type) > 1
