-- Accepted readings grouped by arrival minute instead of device-time minute.
by_arrival AS (
  SELECT * EXCLUDE (window_start), CAST(floor(epoch_us(arrival_time) / 60000000) * 60 AS BIGINT) AS window_start
  FROM readings
)
