-- Drone-minutes whose lowest reading lies in [0, 370].
SELECT window_start, device_id, CAST(count(*) AS INTEGER) AS n_readings, min(barometric_reading) AS min_reading
FROM readings GROUP BY window_start, device_id
HAVING min(barometric_reading) >= 0 AND min(barometric_reading) <= 370
