WITH documents AS (
    SELECT 'resource_card' AS source_table, * FROM resource_card
    UNION ALL BY NAME SELECT 'legal_entity' AS source_table, * FROM legal_entity
    UNION ALL BY NAME SELECT 'filing' AS source_table, * FROM filing
    UNION ALL BY NAME SELECT 'org_structure' AS source_table, * FROM org_structure
    UNION ALL BY NAME SELECT 'approval' AS source_table, * FROM approval
    UNION ALL BY NAME SELECT 'equipment' AS source_table, * FROM equipment
)
SELECT source_table, id, 'blank_unid' AS rule_name FROM documents
WHERE source_table <> 'equipment' AND coalesce(trim(unid, ' '), '') = ''
UNION ALL
SELECT source_table, id, 'long_unid' FROM documents WHERE length(unid) > 32
UNION ALL
SELECT source_table, id, 'broken_link' FROM documents
WHERE (trim(server_name, ' ') <> '' AND trim(dbreplicaid, ' ') <> '' AND trim(universalid, ' ') <> '') IS NOT TRUE
UNION ALL
SELECT source_table, id, 'confirmed_before_created' FROM documents
WHERE statconfirmdate < created AND statconfirmdate <> TIMESTAMP '1900-01-01'
