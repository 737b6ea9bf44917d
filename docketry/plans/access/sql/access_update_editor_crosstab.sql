-- uses: access_update_lines
WITH lines AS (
    SELECT user_name_creator_fio, if(trim(resourcetypename, ' ') <> '', resourcetypename, 'Не указано') AS kind
    FROM access_update_lines
), editors AS (
    SELECT user_name_creator_fio, histogram(kind) AS own, count(*) AS updates,
           (SELECT list(DISTINCT kind ORDER BY kind) FROM lines) AS kinds
    FROM lines GROUP BY user_name_creator_fio
)
SELECT user_name_creator_fio, map(kinds, [coalesce(own[kind], 0)::BIGINT FOR kind IN kinds]) AS cells, updates
FROM editors
