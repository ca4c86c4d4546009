-- Sampling health per drone-minute in series order.
SELECT window_start, device_id, CAST(count(*) AS INTEGER) AS n_readings, max(t) - min(t) AS span_s,
       CASE WHEN max(t) - min(t) <> 0 THEN (count(*) - 1) / (max(t) - min(t)) END AS rate_hz,
       max(t - prev) AS max_gap_s, CAST(count(*) FILTER (WHERE t = prev) AS INTEGER) AS n_repeated_times
FROM (SELECT window_start, device_id, epoch_s AS t,
             lag(epoch_s) OVER (PARTITION BY window_start, device_id ORDER BY epoch_s, barometric_reading) AS prev
      FROM readings)
GROUP BY window_start, device_id
