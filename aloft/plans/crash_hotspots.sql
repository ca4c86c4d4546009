-- Crash onsets per map cell of one hundredth of a degree.
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell,
       count(*) AS n_crashes, count(DISTINCT device_id) AS n_devices
FROM (
  SELECT * FROM (SELECT *, lag(crashed) OVER (PARTITION BY device_id ORDER BY window_start) AS prev FROM status)
  WHERE crashed AND (prev IS NULL OR NOT prev)
) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2
