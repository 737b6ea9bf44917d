-- uses: stage_reporting_entities, stage_reserve_filings
SELECT entity.unid, full_name,
       count(DISTINCT filed.unid) FILTER (jur_person_name = full_name) AS exact_filings,
       count(DISTINCT filed.unid) AS collated_filings
FROM stage_reporting_entities AS entity
LEFT JOIN stage_reserve_filings AS filed
    ON upper(lower(rtrim(jur_person_name, ' '))) = upper(lower(rtrim(full_name, ' ')))
GROUP BY ALL
