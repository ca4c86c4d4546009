-- Landed live readings plus each distinct recorder reading at a drone and device time the landed table lacks.
SELECT device_id, epoch_s, event_time, latitude, longitude, barometric_reading, gyrometer_x, gyrometer_y,
       wind_speed, event_date, event_hour, "partition", "offset", arrival_time, 'live' AS source
FROM landed
UNION ALL
SELECT device_id, epoch_s, to_timestamp(epoch_s), latitude, longitude, barometric_reading, gyrometer_x, gyrometer_y,
       wind_speed, CAST(to_timestamp(epoch_s) AS DATE), CAST(hour(to_timestamp(epoch_s)) AS INTEGER),
       CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ), 'recorder'
FROM recorder r
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.device_id = r.device_id AND l.epoch_s = r.epoch_s)
