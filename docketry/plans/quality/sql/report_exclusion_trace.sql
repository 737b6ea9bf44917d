-- uses: described_cards, parking_versions, stage_reporting_entities, stage_confirmed_approvals
WITH in_period AS (
    FROM status_event
    WHERE server_time_at_create BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-02-01 23:59:59.997'
)
SELECT DISTINCT 'status_event' AS source_table, id, CASE
    WHEN id NOT IN (SELECT id FROM in_period) THEN 'period'
    WHEN (statuscode IN (20, 190)) IS NOT TRUE THEN 'status'
    WHEN (parentdocunids IN (SELECT unid FROM described_cards)) IS NOT TRUE THEN 'card'
    WHEN statuscode = 20 THEN 'included'
    WHEN (parentdocunids IN (SELECT unid FROM described_cards WHERE tracked)) IS NOT TRUE THEN 'resource_type'
    WHEN parentdocunids IN (SELECT parentdocunids FROM in_period WHERE statuscode = 20 GROUP BY 1 HAVING count(*) > 1)
        THEN 'included'
    ELSE 'repeat_activation' END AS outcome
FROM status_event
UNION ALL
SELECT 'equipment', id, CASE
    WHEN enterprise_owner_unit IS DISTINCT FROM 'Орвенталь' THEN 'owner'
    WHEN last_version IS DISTINCT FROM 1 THEN 'last_version'
    WHEN trim(delete_mark, ' ') <> '' THEN 'delete_mark'
    WHEN id IN (SELECT id FROM parking_versions) THEN 'included'
    WHEN category = 'Оборудование АПС/Терминал въезда-выезда' THEN 'function'
    ELSE 'category' END
FROM equipment
UNION ALL
SELECT 'legal_entity', id, CASE
    WHEN act IS DISTINCT FROM '1' THEN 'act'
    WHEN coalesce(flagcategory, '2') = '2' THEN 'flagcategory'
    WHEN coalesce(positionstr, '0') = '0' THEN 'positionstr'
    WHEN coalesce(status, '80') = '80' THEN 'status'
    WHEN country IS DISTINCT FROM 'Россия' THEN 'country'
    WHEN codcategory IS DISTINCT FROM 'NA' THEN 'codcategory'
    WHEN coalesce(trim(forma, ' '), '') = '' OR forma IN ('Иностранное ЮЛ', 'Филиал') THEN 'forma'
    WHEN coalesce(trim(unid, ' '), '') = '' OR length(unid) > 32 THEN 'unid'
    ELSE 'included' END
FROM legal_entity
UNION ALL
SELECT 'filing', id, CASE
    WHEN coalesce(trim(unid, ' '), '') = '' OR length(unid) > 32 THEN 'unid'
    WHEN type_project IS DISTINCT FROM 'Справка-расчет резерва по оплате отпусков для целей бухгалтерского учета'
        THEN 'type'
    WHEN period_date::DATE IS DISTINCT FROM DATE '2023-12-31' THEN 'period'
    WHEN (unid IN (SELECT parentdocunid FROM filing_party)) IS NOT TRUE THEN 'party'
    WHEN unid IN (SELECT parentdocunid FROM filing_party JOIN stage_reporting_entities ON jur_person_name = full_name)
        THEN 'included'
    ELSE 'entity' END
FROM filing
UNION ALL
SELECT DISTINCT 'visa', id, CASE
    WHEN currentlevel IS DISTINCT FROM 1 THEN 'level'
    WHEN (author_ln_edit IN (
        SELECT acl_staffln FROM org_structure WHERE shortpath IN ('ОРВ|СБ|Допуск|Начальник', 'ОРВ|СБ|Допуск|Специалист')
    )) IS NOT TRUE THEN 'desk'
    WHEN mostparentdocunid IN (SELECT unid FROM stage_confirmed_approvals) THEN 'included'
    ELSE 'approval' END
FROM visa
