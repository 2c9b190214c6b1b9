SELECT name, email, device_type, location, registration_date
FROM users
