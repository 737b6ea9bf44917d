SELECT inventory_number, id, modified, category, status_unit_name, location_unit, enterprise_owner_unit
FROM equipment
WHERE trim(inventory_number, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY inventory_number ORDER BY modified DESC NULLS LAST, id DESC) = 1
    AND coalesce(trim(delete_mark, ' '), '') = ''
