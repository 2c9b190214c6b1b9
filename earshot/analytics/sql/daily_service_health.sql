WITH days AS (
    SELECT command_ts::DATE AS day, count(*) AS n_commands,
           count(*) FILTER (success_status <> 'ok') AS n_failed, count(success_status) AS judged,
           count(*) FILTER (response_time >= 0) AS n_timed,
           list(response_time ORDER BY response_time) FILTER (response_time >= 0) AS times
    FROM (SELECT DISTINCT * FROM voice_commands WHERE command_ts IS NOT NULL)
    GROUP BY ALL
)
SELECT day, n_commands, n_failed, n_failed / nullif(judged, 0) AS failure_rate, n_timed,
       list_avg(times) AS avg_response, times[(n_timed * 50 + 99) // 100] AS p50,
       times[(n_timed * 95 + 99) // 100] AS p95, times[(n_timed * 99 + 99) // 100] AS p99
FROM days
