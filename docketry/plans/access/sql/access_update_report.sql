-- uses: access_update_lines
SELECT coalesce(resource_type, 'Документы не найдены') AS resource_type, resourcetypename, link,
       user_name_creator_fio, (unid IS NOT NULL)::INT AS cnt
FROM (VALUES (1)) LEFT JOIN access_update_lines ON true
