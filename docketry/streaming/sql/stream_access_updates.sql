WITH events AS (
    SELECT *, date_trunc('month', server_time_at_create)::DATE AS report_month,
           count(*) FILTER (statuscode = 20)
               OVER (PARTITION BY parentdocunids, date_trunc('month', server_time_at_create)) AS activations
    FROM (SELECT DISTINCT * FROM status_event)
    WHERE server_time_at_create IS NOT NULL
)
SELECT events.id AS event_id, card.id AS card_id, report_month, statuscode, user_name_creator_fio
FROM events JOIN resource_card AS card ON unid = parentdocunids
WHERE statuscode = 20 OR (statuscode = 190 AND resourcetypecode IN ('1', '2') AND activations > 1)
