-- Accepted readings that arrived ten seconds or more after their one-minute window closed.
SELECT "partition", "offset", device_id, window_start, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag_s
FROM (SELECT *, to_timestamp(epoch_s) AS event_time
      FROM readings)
WHERE epoch_us(arrival_time) / 1e6 >= window_start + 60 + 10
