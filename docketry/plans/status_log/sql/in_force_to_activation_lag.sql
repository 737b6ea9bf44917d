WITH activations AS (
    SELECT DISTINCT id, parentdocunids, server_time_at_create AS activated FROM status_event
    WHERE statuscode = 20 AND trim(parentdocunids, ' ') <> '' AND server_time_at_create IS NOT NULL
), decisions AS (
    SELECT parentdocunids AS document, server_time_at_create AS decided, max(id) AS in_force_id FROM status_event
    WHERE statuscode = 190 AND server_time_at_create IS NOT NULL
    GROUP BY ALL
)
SELECT id AS activation_id, parentdocunids, in_force_id, (epoch_us(activated) - epoch_us(decided)) // 1000 AS lag_ms
FROM activations ASOF LEFT JOIN decisions ON parentdocunids = document AND activated >= decided
