WITH steps AS (
    SELECT inventory_number, modified, location_unit AS to_location,
           lag(location_unit) OVER (PARTITION BY inventory_number ORDER BY modified, id) AS from_location
    FROM equipment
    WHERE trim(inventory_number, ' ') <> '' AND trim(location_unit, ' ') <> '' AND modified IS NOT NULL
), flows AS (
    SELECT from_location, to_location, count(*) AS moves, count(DISTINCT inventory_number) AS units,
           max(modified) AS last_moved
    FROM steps WHERE from_location <> to_location GROUP BY ALL
)
SELECT forth.*, forth.moves - coalesce(back.moves, 0) AS net_moves
FROM flows AS forth
LEFT JOIN flows AS back ON back.from_location = forth.to_location AND back.to_location = forth.from_location
