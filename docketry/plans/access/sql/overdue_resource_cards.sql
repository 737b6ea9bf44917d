SELECT card.id AS card_id,
       max(server_time_at_create) FILTER (statuscode = 20) AS last_activation,
       (DATE '2024-02-15' - last_activation::DATE)::INT AS idle_days,
       first(statuscode ORDER BY server_time_at_create DESC, event.id DESC) AS last_status
FROM resource_card AS card
LEFT JOIN status_event AS event ON parentdocunids = unid AND server_time_at_create <= TIMESTAMP '2024-02-15 09:00:00'
WHERE resourcetypecode IN ('1', '2')
GROUP BY card.id
HAVING last_activation IS NULL OR idle_days > 180
