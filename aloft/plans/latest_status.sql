-- The drones of the latest minute, as the status table holds them.
SELECT device_id, latitude, longitude, malfunctioning, crashed
FROM status WHERE window_start = (SELECT max(window_start) FROM status)
