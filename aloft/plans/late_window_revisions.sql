-- Drone-minutes whose status differs when only readings on time are used. Follows both status CTEs.
SELECT s.window_start, s.device_id, o.n_readings AS n_on_time, s.n_readings AS n_all,
       o.malfunctioning AS on_time_malfunctioning, o.crashed AS on_time_crashed, s.malfunctioning, s.crashed
FROM status s LEFT JOIN on_time_status o USING (window_start, device_id)
WHERE o.n_readings IS NULL OR o.n_readings <> s.n_readings OR o.malfunctioning <> s.malfunctioning
   OR o.crashed <> s.crashed
