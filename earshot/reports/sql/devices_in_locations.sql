SELECT device_name, device_model, name, location
FROM devices JOIN users USING (user_id)
WHERE location IN ('Port Averil', 'Sant Oriel')
