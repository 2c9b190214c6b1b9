WITH
-- include: loaded_owners
SELECT left(location, 100) AS location, left(device_model, 50) AS device_model,
       count(*) AS device_count
FROM valid_devices JOIN loaded_users USING (user_id)
WHERE device_name IS DISTINCT FROM 'Orvane Puck 2'
GROUP BY ALL
