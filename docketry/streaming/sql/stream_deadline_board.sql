-- uses: stage_reporting_entities, stage_reserve_filings
SELECT entity.unid, full_name, count(DISTINCT filed.unid) AS filings, min(statconfirmdate) AS first_confirmed,
       CASE WHEN filings = 0 THEN 1 WHEN first_confirmed IS NULL THEN 2
            WHEN first_confirmed >= TIMESTAMP '2024-01-26' THEN 3 ELSE 0 END AS violation_type
FROM stage_reporting_entities AS entity LEFT JOIN stage_reserve_filings AS filed ON jur_person_name = full_name
GROUP BY entity.unid, full_name
