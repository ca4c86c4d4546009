-- Readings strictly within ten seconds of the middle sample of each series.
SELECT window_start, device_id, mid AS mid_s, CAST(l_points AS INTEGER) AS n_points
FROM series JOIN spans USING (window_start, device_id)
