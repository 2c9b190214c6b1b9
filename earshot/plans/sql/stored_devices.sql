SELECT device_id, device_name, device_model, user_id, last_used, purchase_date FROM devices
