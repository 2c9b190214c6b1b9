SELECT location, device_model, count(*) AS device_count,
       (sum(count(*)) OVER city)::BIGINT AS location_devices,
       count(*) / sum(count(*)) OVER city AS share
FROM devices JOIN users USING (user_id)
WHERE location IS NOT NULL AND device_model IS NOT NULL
GROUP BY location, device_model
WINDOW city AS (PARTITION BY location)
QUALIFY count(*) = max(count(*)) OVER city
