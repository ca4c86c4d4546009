-- Readings strictly within ten seconds of the trough of single-minimum candidates.
SELECT x.window_start, x.device_id, CAST(x.pos - c.first_pos AS INTEGER) AS i, x.t - c.t0 AS offset_s, x.t AS epoch_s,
       x.b AS barometric_reading, x.gyrometer_x, x.gyrometer_y, x.wind_speed
FROM numbered x JOIN scorable c USING (window_start, device_id)
WHERE x.t > c.t0 - 10 AND x.t < c.t0 + 10
