-- A drone-minute is crashed when its lowest barometer reading is below zero.
SELECT window_start, device_id, min(barometric_reading) < 0 AS crashed
FROM readings GROUP BY window_start, device_id
