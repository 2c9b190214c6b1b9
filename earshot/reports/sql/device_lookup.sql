SELECT * FROM devices WHERE device_name = 'Orvane Puck 2'
