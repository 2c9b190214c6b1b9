WITH marked AS (
    SELECT *, command_ts > lag(command_ts) OVER (PARTITION BY user_id ORDER BY command_ts)
                           + INTERVAL 30 MINUTES AS opens
    FROM (SELECT DISTINCT * FROM voice_commands)
    WHERE user_id IS NOT NULL AND command_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY command_ts) AS session_no
    FROM marked
)
SELECT user_id, min(command_ts) AS session_start, max(command_ts) AS session_end,
       count(*) AS n_commands, count(*) FILTER (success_status <> 'ok') AS n_failed
FROM numbered
GROUP BY user_id, session_no
