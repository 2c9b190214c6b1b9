SELECT * FROM devices WHERE device_name IS DISTINCT FROM 'Orvane Puck 2'
