-- One alert per crashed drone-minute.
SELECT window_start, device_id, latitude, longitude FROM status WHERE crashed
