WITH actions (kind, id, name, happened) AS (
    SELECT 'activation', id, user_name_creator_fio, server_time_at_create FROM status_event WHERE statuscode = 20
    UNION SELECT 'visa', id, author_fio, created FROM visa
    UNION SELECT 'filing', id, initiator_fio, created FROM filing
)
SELECT upper(rtrim(name, ' ')) AS person, date_trunc('month', happened)::DATE AS report_month,
       count(*) FILTER (kind = 'activation') AS activations,
       count(*) FILTER (kind = 'visa') AS visas,
       count(*) FILTER (kind = 'filing') AS filings
FROM actions
WHERE person <> '' AND happened IS NOT NULL
GROUP BY ALL
