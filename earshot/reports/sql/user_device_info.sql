SELECT user_id, name AS user_name, email, device_type, location, registration_date,
       device_id, device_name, device_model, last_used, purchase_date
FROM devices JOIN users USING (user_id)
