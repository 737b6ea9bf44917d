-- Resource cards as the access update report shows them.
SELECT unid, resourcetypename, resourcetypecode IN ('1', '2') AS tracked,
       coalesce(
           MAP {'1': 'Информационный доступ', '2': 'Объектовый доступ', '3': ' Удаленный доступ'}[resourcetypecode],
           'Вкладка тип ресурса отсутсвует'
       ) AS resource_type,
       '<A HRef="Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid || '">'
           || resourcename || '</A>' AS link
FROM resource_card
