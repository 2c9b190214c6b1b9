SELECT users.*, device_id, device_name, device_model, devices.user_id AS device_user_id,
       last_used, purchase_date
FROM devices JOIN users USING (user_id)
