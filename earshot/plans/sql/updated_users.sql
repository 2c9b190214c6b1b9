SELECT user_id, name, email, registration_date, device_type, location, version AS updates_applied
FROM (
-- include: user_versions
)
QUALIFY version = max(version) OVER (PARTITION BY user_id)
