SELECT grouping(location, device_type, month_start)::INT AS total_level,
       location, device_type, month_start, count(*) AS n_commands,
       count(*) FILTER (success_status <> 'ok') AS n_failed, count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT *, date_trunc('month', command_ts)::DATE AS month_start FROM voice_commands)
JOIN users USING (user_id)
GROUP BY CUBE (location, device_type, month_start)
HAVING count(*) > 0
