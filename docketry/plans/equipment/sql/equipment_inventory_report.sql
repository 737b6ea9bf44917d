-- uses: inventory_lines
SELECT coalesce(unit_type, 'Документы не найдены') AS unit_type, category, link, status_unit_name, location_unit,
       (category IS NOT NULL)::INT AS cnt
FROM (VALUES ('Орвенталь')) AS owners (enterprise_owner_unit) LEFT JOIN inventory_lines USING (enterprise_owner_unit)
