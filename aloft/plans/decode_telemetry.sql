-- One typed reading per accepted message, with the device time as a UTC timestamp.
SELECT "partition", "offset", arrival_time, device_id, epoch_s,
       to_timestamp(epoch_s) AS event_time,
       latitude, longitude, barometric_reading, gyrometer_x, gyrometer_y, wind_speed
FROM readings
