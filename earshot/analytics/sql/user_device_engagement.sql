WITH handling AS (
    SELECT command_id, count(*) AS n, sum(duration) FILTER (duration >= 0) AS duration
    FROM (SELECT DISTINCT * FROM interactions)
    GROUP BY ALL
), pairs AS (
    SELECT c.user_id, device_id, d.user_id IS NOT DISTINCT FROM c.user_id AS is_owner,
           used, n, duration, command_text,
           count(command_text) OVER (PARTITION BY c.user_id, device_id, command_text) AS said
    FROM (SELECT device_id, command_id, max(usage_count) AS used FROM device_commands GROUP BY ALL)
    JOIN devices d USING (device_id)
    JOIN (SELECT DISTINCT * FROM voice_commands) c USING (command_id)
    LEFT JOIN handling USING (command_id)
    WHERE c.user_id IN (SELECT user_id FROM users)
)
SELECT user_id, device_id, is_owner, count(*) AS n_commands,
       coalesce(sum(used), 0)::BIGINT AS total_usage, coalesce(sum(n), 0)::BIGINT AS n_interactions,
       coalesce(sum(duration), 0)::BIGINT AS total_duration,
       first(command_text ORDER BY said DESC, command_text) AS top_command
FROM pairs
GROUP BY ALL
