SELECT id, parentdocunids, server_time_at_create,
       row_number() OVER (ORDER BY server_time_at_create NULLS FIRST, id) AS entry_no,
       row_number() OVER (PARTITION BY parentdocunids ORDER BY server_time_at_create NULLS FIRST, id)
           AS document_entry_no,
       count(*) OVER (PARTITION BY parentdocunids) AS document_events,
       count(*) OVER () AS total_events
FROM (SELECT DISTINCT * FROM status_event)
