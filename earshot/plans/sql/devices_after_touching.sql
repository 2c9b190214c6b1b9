SELECT * REPLACE (
    CASE WHEN device_name = 'eVello Slate' THEN TIMESTAMP '2026-12-02' ELSE last_used END AS last_used
)
FROM devices
