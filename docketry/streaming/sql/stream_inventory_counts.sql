-- uses: equipment_current_upsert
SELECT location_unit, category, count(*) AS units FROM equipment_current_upsert GROUP BY ALL
