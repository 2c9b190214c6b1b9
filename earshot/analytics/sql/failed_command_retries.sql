SELECT f.command_text, count(DISTINCT f.command_id) AS n_failed,
       count(DISTINCT f.command_id) FILTER (r.command_id IS NOT NULL) AS n_retried,
       count(DISTINCT f.command_id) FILTER (r.success_status = 'ok') AS n_recovered
FROM voice_commands f
LEFT JOIN voice_commands r
  ON r.user_id = f.user_id AND r.command_text = f.command_text
 AND r.command_ts BETWEEN f.command_ts AND f.command_ts + INTERVAL 60 SECONDS
 AND (r.command_ts > f.command_ts OR r.command_id > f.command_id)
WHERE f.success_status <> 'ok'
  AND f.user_id IS NOT NULL AND f.command_ts IS NOT NULL AND f.command_text IS NOT NULL
GROUP BY ALL
