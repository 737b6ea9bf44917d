SELECT date_trunc('month', server_time_at_create)::DATE AS event_month,
       count(DISTINCT id) AS events,
       count(DISTINCT parentdocunids) AS documents,
       count(DISTINCT id) FILTER (loaded_at::DATE > last_day(server_time_at_create)) AS late_events,
       max(loaded_at) AS last_loaded_at
FROM status_event
WHERE server_time_at_create IS NOT NULL
GROUP BY event_month
