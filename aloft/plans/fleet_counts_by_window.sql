-- Drones, malfunctioning and crashed drones per minute.
SELECT window_start, count(*) AS n_devices, count(*) FILTER (WHERE malfunctioning) AS n_malfunctioning,
       count(*) FILTER (WHERE crashed) AS n_crashed
FROM status GROUP BY window_start
