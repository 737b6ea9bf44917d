SELECT parentdocunids, id AS event_id, statuscode, server_time_at_create AS changed_at,
       user_name_creator_fio AS changed_by,
       max(server_time_at_create) FILTER (statuscode = 20) OVER (PARTITION BY parentdocunids) AS last_activation
FROM status_event
WHERE trim(parentdocunids, ' ') <> '' AND statuscode IS NOT NULL AND server_time_at_create IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parentdocunids ORDER BY server_time_at_create DESC, id DESC) = 1
