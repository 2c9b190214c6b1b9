SELECT name, email, device_type, location, device_name, device_model
FROM devices JOIN users USING (user_id)
