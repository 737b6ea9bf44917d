SELECT DISTINCT unid, 'Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid AS link_ln,
       predpr, forma, name_jur, forma || ' ' || name_jur AS full_name
FROM legal_entity
WHERE trim(unid, ' ') <> '' AND length(unid) <= 32
  AND act = '1' AND country = 'Россия' AND codcategory = 'NA'
  AND trim(forma, ' ') <> '' AND forma NOT IN ('Иностранное ЮЛ', 'Филиал')
  AND flagcategory <> '2' AND positionstr <> '0' AND status <> '80'
