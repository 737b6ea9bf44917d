-- The kinds of document whose signing counts as the access desk's work.
SELECT unnest([
    'Руководство / инструкция администратора IT системы',
    'Паспорт объектового доступа',
    'Заявление о переводе сотрудника',
    'Заявление о приеме на работу',
    'Приказ / Распоряжение о создании / изменении структуры',
    'Приказ / Распоряжение об изменении структуры на основании решения Совета',
    'Заявление о назначении временно исполняющего обязанности',
    'Карточка IT работы',
    'Разрешение о прохождении практики на должности'
]) AS type_project
