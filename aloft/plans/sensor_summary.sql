-- Carried sensors per drone-minute.
SELECT window_start, device_id, avg(gyrometer_x) AS mean_gyro_x, avg(gyrometer_y) AS mean_gyro_y,
       greatest(max(abs(gyrometer_x)), max(abs(gyrometer_y))) AS max_abs_gyro, max(wind_speed) AS max_wind,
       CAST(count(*) FILTER (WHERE gyrometer_x IS NULL) + count(*) FILTER (WHERE gyrometer_y IS NULL)
            + count(*) FILTER (WHERE wind_speed IS NULL) AS INTEGER) AS n_missing
FROM readings GROUP BY window_start, device_id
