WITH marked AS (
    SELECT *, server_time_at_create <= lag(server_time_at_create) OVER card + INTERVAL 7 DAY AS is_repeat
    FROM (SELECT DISTINCT * FROM status_event)
    WHERE statuscode = 20 AND server_time_at_create IS NOT NULL AND trim(parentdocunids, ' ') <> ''
      AND parentdocunids IN (SELECT unid FROM resource_card)
    WINDOW card AS (PARTITION BY parentdocunids ORDER BY server_time_at_create, id)
), days AS (
    SELECT user_name_creator_fio, server_time_at_create::DATE AS activity_day, count(*) AS activations,
           count(*) FILTER (is_repeat) AS reactivations, count(DISTINCT parentdocunids) FILTER (is_repeat) AS cards
    FROM marked
    WHERE trim(user_name_creator_fio, ' ') <> ''
    GROUP BY ALL
), expecting AS (
    SELECT *,
           activations
           * (sum(reactivations) OVER editor - reactivations
              + 10 * (sum(reactivations) OVER () + 1) / (sum(activations) OVER () + 2))
           / (sum(activations) OVER editor - activations + 10) AS expected
    FROM days
    WINDOW editor AS (PARTITION BY user_name_creator_fio)
), measured AS (
    SELECT *, activations - reactivations AS plain,
           reactivations * ln(reactivations / expected)
           + plain * ln(greatest(plain, 1) / (activations - expected)) AS half_deviance
    FROM expecting
    WHERE reactivations > 0
)
SELECT * EXCLUDE (plain, half_deviance),
       round(sign(reactivations - expected) * sqrt(greatest(2 * half_deviance, 0)), 6) AS score,
       score >= 3 AND reactivations >= 3 AS flagged
FROM measured
