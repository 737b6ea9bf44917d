-- uses: inventory_lines
SELECT enterprise_owner_unit, coalesce(unit_type, 'Документы не найдены') AS unit_type, category, link,
       status_unit_name, location_unit, (category IS NOT NULL)::INT AS cnt
FROM (SELECT DISTINCT enterprise_owner_unit FROM equipment WHERE enterprise_owner_unit IS NOT NULL)
LEFT JOIN inventory_lines USING (enterprise_owner_unit)
