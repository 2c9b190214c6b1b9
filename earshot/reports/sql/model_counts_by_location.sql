SELECT location, device_model, count(*) AS device_count
FROM devices JOIN users USING (user_id)
GROUP BY ALL
ORDER BY location NULLS LAST, device_count DESC, device_model NULLS LAST
