-- uses: equipment_inventory_report
SELECT (3 - grouping(unit_type) - grouping(location_unit) - grouping(status_unit_name))::INT AS depth,
       unit_type, location_unit, status_unit_name, sum(cnt)::BIGINT AS units
FROM equipment_inventory_report
GROUP BY ROLLUP (unit_type, location_unit, status_unit_name)
