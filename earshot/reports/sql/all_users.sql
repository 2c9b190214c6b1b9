SELECT user_id, name, email, registration_date, device_type, location
FROM users
