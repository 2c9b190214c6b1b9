WITH owned AS (
    SELECT * FROM devices JOIN users USING (user_id)
), retired AS (
    SELECT device_id FROM devices WHERE device_name = 'Orvane Puck 2'
), cases (case_no, n_rows) AS (
    SELECT unnest([1, 2]), count(*) FROM users
    UNION ALL SELECT unnest([3, 4]), count(*) FROM owned
    UNION ALL SELECT 5, count(*) FROM skills
    UNION ALL SELECT 6, least(3, count(*)) FROM owned JOIN interactions USING (user_id)
    UNION ALL SELECT 7, least(3, count(DISTINCT (name, device_name, command_text)))
    FROM owned JOIN voice_commands USING (user_id)
    UNION ALL SELECT 8, count(*) FROM devices JOIN voice_commands USING (user_id)
    UNION ALL SELECT 9, count(*) FROM owned WHERE location IN ('Port Averil', 'Sant Oriel')
    UNION ALL SELECT 10, count(*) FROM devices
    UNION ALL SELECT 11, count(*) FROM retired
    UNION ALL SELECT 12, count(*) FROM devices WHERE device_name = 'eVello Slate'
    UNION ALL SELECT 13, count(DISTINCT (location, device_model))
    FROM owned ANTI JOIN retired USING (device_id)
    UNION ALL SELECT 14, count(DISTINCT (name, email))
    FROM users JOIN voice_commands USING (user_id) WHERE command_text = 'Check my inbox'
)
SELECT case_no, n_rows,
       CASE WHEN case_no < 11 THEN (SELECT count(*) FROM devices)
            ELSE (SELECT count(*) FROM devices ANTI JOIN retired USING (device_id))
       END AS devices_after,
       CASE WHEN case_no < 11 THEN (SELECT count(*) FROM device_commands)
            ELSE (SELECT count(*) FROM device_commands ANTI JOIN retired USING (device_id))
       END AS links_after,
       CASE WHEN case_no < 12 THEN 0
            ELSE (SELECT count(*) FROM devices WHERE device_name = 'eVello Slate')
       END AS audits_after
FROM cases
