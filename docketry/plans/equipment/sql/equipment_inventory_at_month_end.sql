-- uses: parking_versions
WITH then_current AS (
    SELECT id FROM equipment
    WHERE trim(inventory_number, ' ') <> '' AND modified < TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY inventory_number ORDER BY modified DESC, id DESC) = 1
)
SELECT coalesce(unit_type, 'Документы не найдены') AS unit_type, category, link, status_unit_name, location_unit,
       (category IS NOT NULL)::INT AS cnt
FROM (VALUES ('Орвенталь')) AS owners (enterprise_owner_unit)
LEFT JOIN (FROM parking_versions JOIN then_current USING (id)) USING (enterprise_owner_unit)
