-- First and last device time, readings and last arrival per drone over the whole topic.
SELECT device_id, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s, count(*) AS n_readings,
       max(arrival_time) AS last_arrival_time
FROM readings GROUP BY device_id
