WITH spoken AS (
    SELECT user_id, count(DISTINCT command_id) AS n,
           count(DISTINCT command_id) FILTER (success_status <> 'ok') AS failures,
           min(command_ts) AS first_ts, max(command_ts) AS last_ts,
           count(DISTINCT command_ts::DATE) AS n_days
    FROM voice_commands
    GROUP BY ALL
), handled AS (
    SELECT user_id, count(*) AS n, sum(duration) FILTER (duration >= 0) AS duration
    FROM (SELECT DISTINCT * FROM interactions)
    GROUP BY ALL
)
SELECT user_id,
       (SELECT count(*) FROM devices d WHERE d.user_id = u.user_id) AS n_devices,
       coalesce(spoken.n, 0) AS n_commands, coalesce(failures, 0) AS n_failed,
       first_ts AS first_command_ts, last_ts AS last_command_ts, coalesce(n_days, 0) AS active_days,
       coalesce(handled.n, 0) AS n_interactions, coalesce(duration, 0)::BIGINT AS total_duration,
       (SELECT count(DISTINCT skill_id) FROM user_skills s WHERE s.user_id = u.user_id) AS n_skills
FROM users u LEFT JOIN spoken USING (user_id) LEFT JOIN handled USING (user_id)
