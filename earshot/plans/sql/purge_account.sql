WITH expired AS (
    SELECT command_id FROM voice_commands WHERE command_ts < TIMESTAMP '2026-09-01'
    EXCEPT SELECT command_id FROM admin_requests WHERE kind = 'hold'
), counts (table_name, rows_before, rows_removed) AS (
    SELECT 'voice_commands', count(*), count(*) FILTER (command_id IN (FROM expired))
    FROM voice_commands
    UNION ALL SELECT 'interactions', count(*), count(*) FILTER (command_id IN (FROM expired))
    FROM interactions
    UNION ALL SELECT 'device_commands', count(*), count(*) FILTER (command_id IN (FROM expired))
    FROM device_commands
    UNION ALL SELECT 'skill_usage', count(*), count(*) FILTER (
        interaction_id IN (SELECT interaction_id FROM interactions JOIN expired USING (command_id)))
    FROM skill_usage
)
SELECT *, rows_before - rows_removed AS rows_after FROM counts
