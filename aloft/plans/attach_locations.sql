-- Every recorder sample with its drone's agreed home position (null when unknown or disputed).
WITH located AS (
  SELECT device_id,
         min(latitude) FILTER (WHERE usable) AS latitude, min(longitude) FILTER (WHERE usable) AS longitude,
         count(*) FILTER (WHERE usable) > 0
           AND count(DISTINCT (latitude, longitude)) FILTER (WHERE usable) = 1 AS ok
  FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                  AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
        FROM device_locations)
  GROUP BY device_id
)
SELECT s.device_id, s."TimeStamp", s.barometric_reading, s.gyrometer_x, s.gyrometer_y, s.wind_speed,
       l.latitude, l.longitude
FROM recorder_samples s LEFT JOIN (SELECT * FROM located WHERE ok) l USING (device_id)
