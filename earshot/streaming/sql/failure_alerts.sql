SELECT user_id, window_start, count(*) AS n_commands,
       count(*) FILTER (success_status <> 'ok') AS n_failed
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, command_ts) - to_minutes(unnest([0, 5]))
                  AS window_start
    FROM (SELECT DISTINCT * FROM voice_commands)
    WHERE user_id IS NOT NULL AND command_ts IS NOT NULL
)
GROUP BY ALL
HAVING n_failed >= 3
