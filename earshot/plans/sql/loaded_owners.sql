-- Common table expressions for the users and devices that a full refresh loads.
valid_users AS (
    SELECT * FROM users
    WHERE (length(rtrim(name, ' ')) > 100 OR length(rtrim(email, ' ')) > 100
           OR length(rtrim(device_type, ' ')) > 50 OR length(rtrim(location, ' ')) > 100) IS NOT TRUE
), loaded_users AS (
    SELECT * FROM valid_users
    QUALIFY email IS NULL OR user_id = min(user_id) OVER (PARTITION BY left(email, 100))
), valid_devices AS (
    SELECT * FROM devices
    WHERE user_id IN (SELECT user_id FROM loaded_users)
      AND (length(rtrim(device_name, ' ')) > 100 OR length(rtrim(device_model, ' ')) > 50)
          IS NOT TRUE
)
