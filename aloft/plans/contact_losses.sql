-- Stretches between a drone's neighbouring fresh readings from which readings came only later.
, moments AS (
  SELECT device_id, to_timestamp(epoch_s) AS event_time, min(barometric_reading) AS reading, min(arrival_time) AS arrival,
         bool_or(epoch_us(arrival_time) - epoch_us(to_timestamp(epoch_s)) < 10000000) AS fresh
  FROM readings
  GROUP BY 1, 2
)
SELECT device_id, min(event_time) AS first_missed, lost_at, regained_at, count(*) AS n_missed,
       min(reading) AS min_reading, min(reading) < 0 AS crashed, min(arrival) AS learned_at
FROM (
  SELECT m.*, before.event_time AS lost_at, after.event_time AS regained_at
  FROM (SELECT * FROM moments WHERE NOT fresh) m
  ASOF LEFT JOIN (SELECT * FROM moments WHERE fresh) before
    ON m.device_id = before.device_id AND m.event_time > before.event_time
  ASOF LEFT JOIN (SELECT * FROM moments WHERE fresh) after
    ON m.device_id = after.device_id AND m.event_time < after.event_time
)
GROUP BY device_id, lost_at, regained_at
HAVING epoch_us(coalesce(regained_at, max(event_time))) - epoch_us(coalesce(lost_at, min(event_time))) > 10000000
