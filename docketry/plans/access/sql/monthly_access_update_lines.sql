-- uses: described_cards
-- The lines of the calendar months that the monthly tables carry.
WITH events AS (
    SELECT *, date_trunc('month', server_time_at_create)::DATE AS event_month,
           count(*) FILTER (statuscode = 20)
               OVER (PARTITION BY parentdocunids, date_trunc('month', server_time_at_create)) AS activations
    FROM status_event
    WHERE server_time_at_create <= last_day(server_time_at_create) + TIME '23:59:59.997'
      AND server_time_at_create::DATE BETWEEN DATE '2022-12-01' AND DATE '2024-02-29'
)
SELECT * FROM described_cards JOIN events ON parentdocunids = unid
WHERE statuscode = 20 OR (statuscode = 190 AND tracked AND activations > 1)
