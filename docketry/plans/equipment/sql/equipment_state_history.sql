WITH kept AS (
    SELECT inventory_number, modified, status_unit_name, location_unit,
           coalesce(trim(delete_mark, ' '), '') <> '' AS deleted,
           [status_unit_name, location_unit, deleted::VARCHAR] AS state
    FROM equipment
    WHERE trim(inventory_number, ' ') <> '' AND modified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_number, modified ORDER BY id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY inventory_number ORDER BY modified)
            - row_number() OVER (PARTITION BY inventory_number, state ORDER BY modified) AS run
    FROM kept
)
SELECT inventory_number, min(modified) AS valid_from,
       lead(min(modified)) OVER (PARTITION BY inventory_number ORDER BY min(modified)) AS valid_to,
       status_unit_name, location_unit, deleted, count(*) AS versions
FROM runs
GROUP BY inventory_number, status_unit_name, location_unit, deleted, run
