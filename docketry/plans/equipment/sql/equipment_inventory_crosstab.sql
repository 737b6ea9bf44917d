-- uses: equipment_inventory_report
SELECT grouping(location_unit) = 1 AS is_total, location_unit,
       count(*) FILTER (unit_type = 'Терминал въезда') AS entry_terminals,
       count(*) FILTER (unit_type = 'Терминал выезда') AS exit_terminals,
       count(*) FILTER (unit_type = 'Кассовый терминал') AS pay_terminals,
       count(*) FILTER (unit_type = 'Шлагбаум') AS barriers,
       count(*) FILTER (unit_type = 'Видеокамера СРНЗ') AS cameras,
       count(*) FILTER (unit_type = 'Мультикон') AS ticket_units,
       count(*) FILTER (unit_type = 'Банкнотоприемник') AS note_acceptors,
       count(*) FILTER (unit_type = 'Эквайринг') AS card_units,
       count(*) AS units
FROM equipment_inventory_report
WHERE cnt = 1
GROUP BY ROLLUP (location_unit)
