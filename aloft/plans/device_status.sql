-- Status per drone-minute. Follows the detector steps.
SELECT window_start, device_id, latitude, longitude, CAST(n AS INTEGER) AS n_readings, m AS min_reading, rmse,
       coalesce(rmse < 11, false) AS malfunctioning, m < 0 AS crashed
FROM series LEFT JOIN scores USING (window_start, device_id)
