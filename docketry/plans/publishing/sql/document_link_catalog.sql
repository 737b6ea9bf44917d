WITH documents AS (
    SELECT 'resource_card' AS source_table, resourcename AS caption, * FROM resource_card
    UNION ALL BY NAME SELECT 'equipment' AS source_table, unit AS caption, * FROM equipment
    UNION ALL BY NAME SELECT 'legal_entity' AS source_table, forma || ' ' || name_jur AS caption, * FROM legal_entity
    UNION ALL BY NAME SELECT 'filing' AS source_table, registration_number AS caption, * FROM filing
    UNION ALL BY NAME SELECT 'org_structure' AS source_table, shortpath AS caption, * FROM org_structure
    UNION ALL BY NAME SELECT 'approval' AS source_table, type_project AS caption, * FROM approval
)
SELECT source_table, id, 'Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid AS url,
       '<A HRef="' || url || '">' || caption || '</A>' AS anchor
FROM documents
