WITH seen AS (
    SELECT device_id, d.user_id, greatest(max(last_used), max(command_ts)) AS last_seen,
           (DATE '2026-12-02' - last_seen::DATE)::INT AS idle_days
    FROM devices d
    LEFT JOIN device_commands USING (device_id)
    LEFT JOIN voice_commands USING (command_id)
    GROUP BY device_id, d.user_id
)
SELECT *, EXISTS (SELECT 1 FROM seen o WHERE o.user_id = seen.user_id AND o.idle_days < 90)
              AS owner_has_active_device
FROM seen
WHERE idle_days IS NULL OR idle_days >= 90
