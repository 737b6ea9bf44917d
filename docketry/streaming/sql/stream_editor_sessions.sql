WITH marked AS (
    SELECT *, server_time_at_create > lag(server_time_at_create) OVER editor + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM status_event)
    WHERE trim(user_name_creator_fio, ' ') <> '' AND server_time_at_create IS NOT NULL
    WINDOW editor AS (PARTITION BY user_name_creator_fio ORDER BY server_time_at_create)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY user_name_creator_fio ORDER BY server_time_at_create) AS session_no
    FROM marked
)
SELECT user_name_creator_fio, min(server_time_at_create) AS first_at, max(server_time_at_create) AS last_at,
       count(*) AS events, count(*) FILTER (statuscode = 20) AS activations
FROM numbered
GROUP BY user_name_creator_fio, session_no
