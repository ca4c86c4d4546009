-- Lowest latitude and lowest longitude per drone-minute, each on its own.
SELECT window_start, device_id, min(latitude) AS latitude, min(longitude) AS longitude
FROM readings GROUP BY window_start, device_id
