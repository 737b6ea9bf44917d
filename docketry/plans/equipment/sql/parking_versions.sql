-- The undeleted versions of parking equipment, current or not, as inventory lines.
WITH unit_types (unit_type, kind, functions) AS (
    VALUES ('Терминал въезда', 'Терминал въезда-выезда', ['Контроль въезда', 'Въездной парковочный терминал']),
           ('Терминал выезда', 'Терминал въезда-выезда', ['Контроль выезда', 'Выездной парковочный терминал']),
           ('Кассовый терминал', 'Кассовый автомат', NULL),
           ('Шлагбаум', 'Шлагбаум', NULL),
           ('Видеокамера СРНЗ', 'Видеокамера (распознавание номерных знаков автомобилей)', NULL),
           ('Мультикон', 'Мультикон', NULL),
           ('Банкнотоприемник', 'Банкнотоприемник', NULL),
           ('Эквайринг', 'Эквайринг', NULL)
)
SELECT id, last_version, enterprise_owner_unit, unit_type, category,
       '<A HRef="Notes://' || server_name || '/' || dbreplicaid || '/0/' || universalid || '">'
           || unit || '</A>' AS link,
       status_unit_name, location_unit
FROM equipment JOIN unit_types ON category = 'Оборудование АПС/' || kind
WHERE coalesce(trim(delete_mark, ' '), '') = ''
  AND (functions IS NULL OR list_contains(functions, function_unit))
