WITH steps AS (
    SELECT lag(command_text) OVER spoken AS from_text, command_text AS to_text,
           epoch_us(command_ts) - epoch_us(lag(command_ts) OVER spoken) AS gap
    FROM (SELECT DISTINCT * FROM voice_commands)
    WHERE user_id IS NOT NULL AND command_ts IS NOT NULL AND command_text IS NOT NULL
    WINDOW spoken AS (PARTITION BY user_id ORDER BY command_ts, command_id)
)
SELECT from_text, to_text, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY from_text) AS probability
FROM steps
WHERE gap <= 30 * 60 * 1000000
GROUP BY from_text, to_text
