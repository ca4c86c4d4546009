-- Flights per drone: a new one starts wherever the time gap exceeds 30 seconds.
SELECT device_id, min(epoch_s) AS session_start, max(epoch_s) AS session_end, count(*) AS n_readings,
       min(barometric_reading) AS min_reading, max(barometric_reading) AS max_reading,
       min(barometric_reading) < 0 AS crashed
FROM (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) AS gap FROM readings)
) GROUP BY device_id, session
