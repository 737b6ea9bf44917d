WITH steps AS (
    SELECT parentdocunids, lag(statuscode) OVER document AS from_status, statuscode AS to_status,
           (epoch_us(server_time_at_create) - epoch_us(lag(server_time_at_create) OVER document)) // 1000 AS ms
    FROM (SELECT DISTINCT * FROM status_event)
    WHERE trim(parentdocunids, ' ') <> '' AND statuscode IS NOT NULL AND server_time_at_create IS NOT NULL
    WINDOW document AS (PARTITION BY parentdocunids ORDER BY server_time_at_create, id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT parentdocunids) AS documents,
       avg(ms) AS mean_ms, max(ms) AS max_ms
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
