WITH
-- include: value_rows
, incoming AS (
    SELECT given['device_id']::BIGINT AS device_id, given['command_id']::BIGINT AS command_id,
           given['usage_count']::INT AS used, true AS reported
    FROM value_rows
    WHERE table_name = 'device_commands' AND usable
), counts AS (
    FROM incoming SEMI JOIN devices USING (device_id) SEMI JOIN voice_commands USING (command_id)
    UNION ALL
    SELECT device_id, command_id, max(usage_count), false
    FROM device_commands
    WHERE device_id IS NOT NULL AND command_id IS NOT NULL
    GROUP BY device_id, command_id
), totals AS (
    SELECT device_id, command_id, sum(used) AS total, max(used) FILTER (NOT reported) AS stored,
           count(*) FILTER (reported) AS reports, bool_and(reported) AS unseen,
           (total NOT BETWEEN -2147483648 AND 2147483647) IS TRUE AS refused
    FROM counts
    GROUP BY device_id, command_id
)
SELECT device_id, command_id, if(refused, stored, total)::INT AS usage_count, reports,
       unseen AND NOT refused AS inserted, refused
FROM totals
