-- First crashed minute of each crash episode of a drone.
SELECT window_start, device_id, latitude, longitude FROM (
  SELECT *, lag(crashed) OVER (PARTITION BY device_id ORDER BY window_start) AS prev FROM status
) WHERE crashed AND (prev IS NULL OR NOT prev)
