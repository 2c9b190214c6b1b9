SELECT device_model,
       (row_number() OVER (PARTITION BY device_model ORDER BY n_commands DESC, command_text))::INT
           AS rank,
       command_text, n_commands
FROM (
    SELECT device_model, command_text, count(DISTINCT command_id) AS n_commands
    FROM device_commands JOIN devices USING (device_id) JOIN voice_commands USING (command_id)
    WHERE device_model IS NOT NULL AND command_text IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
