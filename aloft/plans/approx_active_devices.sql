-- Distinct drones per event minute.
SELECT window_start, count(DISTINCT device_id) AS n_devices FROM readings GROUP BY window_start
