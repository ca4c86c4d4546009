-- One row per distinct reading content, from its earliest copy, with the number of copies.
SELECT first.partition AS "partition", first.offset AS "offset", first.arrival_time AS arrival_time,
       device_id, epoch_s,
       to_timestamp(epoch_s) AS event_time,
       latitude, longitude, barometric_reading, gyrometer_x, gyrometer_y, wind_speed, n_copies
FROM (
  SELECT device_id, epoch_s, barometric_reading, latitude, longitude, gyrometer_x, gyrometer_y, wind_speed,
         min({'arrival_time': arrival_time, 'partition': "partition", 'offset': "offset"}) AS first,
         CAST(count(*) AS INTEGER) AS n_copies
  FROM readings
  GROUP BY ALL
)
