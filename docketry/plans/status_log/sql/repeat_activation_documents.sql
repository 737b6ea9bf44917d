SELECT date_trunc('month', server_time_at_create)::DATE AS event_month, parentdocunids,
       count(*) AS activations, count(DISTINCT id) AS distinct_events,
       min(server_time_at_create) AS first_at, max(server_time_at_create) AS last_at
FROM status_event
WHERE statuscode = 20 AND server_time_at_create IS NOT NULL
GROUP BY ALL
HAVING activations > 1
