-- uses: described_cards
-- The lines of the period, and whether each was already there when the period closed.
WITH events AS (
    SELECT *, loaded_at <= TIMESTAMP '2024-02-02' AS timely,
           count(*) FILTER (statuscode = 20) OVER document AS activations,
           count(*) FILTER (statuscode = 20 AND loaded_at <= TIMESTAMP '2024-02-02') OVER document AS timely_activations
    FROM status_event
    WHERE server_time_at_create BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-02-01 23:59:59.997'
    WINDOW document AS (PARTITION BY parentdocunids)
)
SELECT unid, tracked, resource_type, resourcetypename, link, user_name_creator_fio,
       timely AND (statuscode = 20 OR timely_activations > 1) AS was_reported
FROM described_cards JOIN events ON parentdocunids = unid
WHERE statuscode = 20 OR (statuscode = 190 AND tracked AND activations > 1)
