WITH latest AS (
    SELECT device_id, last_used, update_id, count(*) OVER (PARTITION BY device_id) AS n
    FROM (SELECT DISTINCT * FROM device_updates)
    WHERE list_contains(set_columns, 'last_used')
      AND (NOT list_contains(set_columns, 'user_id') OR user_id IN (SELECT user_id FROM users))
      AND (list_contains(set_columns, 'device_name') AND length(rtrim(device_name, ' ')) > 100)
          IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY issued_at DESC, update_id DESC) = 1
)
SELECT device_id, CASE WHEN n IS NULL THEN d.last_used ELSE latest.last_used END AS last_used,
       update_id AS last_update_id, coalesce(n, 0) AS n_updates
FROM devices d LEFT JOIN latest USING (device_id)
