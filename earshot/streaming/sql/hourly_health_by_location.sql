SELECT date_trunc('hour', command_ts) AS hour_start, location, count(*) AS n_commands,
       count(*) FILTER (success_status <> 'ok') AS n_failed,
       avg(response_time) FILTER (response_time >= 0) AS avg_response,
       max(response_time) FILTER (response_time >= 0) AS max_response
FROM (SELECT DISTINCT * FROM voice_commands) LEFT JOIN users USING (user_id)
WHERE command_ts IS NOT NULL
GROUP BY ALL
