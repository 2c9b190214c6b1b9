SELECT device_name, length(device_model)::INT AS device_model_length
FROM devices
