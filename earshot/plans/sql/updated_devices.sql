SELECT device_id, device_name, device_model, user_id, last_used, purchase_date,
       version AS updates_applied
FROM (
-- include: device_versions
)
QUALIFY version = max(version) OVER (PARTITION BY device_id)
