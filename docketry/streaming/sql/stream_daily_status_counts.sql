SELECT server_time_at_create::DATE AS event_day, statuscode, count(DISTINCT id) AS events,
       count(DISTINCT id) FILTER (loaded_at > server_time_at_create + INTERVAL 24 HOUR) AS late_events
FROM status_event
WHERE server_time_at_create IS NOT NULL
GROUP BY ALL
