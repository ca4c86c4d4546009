-- Flight-recorder samples as readings: finite barometer, exact repeated uploads once, home
-- coordinates from the location lookup (null when unknown or not agreed).
located AS (
  SELECT device_id,
         min(latitude) FILTER (WHERE usable) AS latitude, min(longitude) FILTER (WHERE usable) AS longitude,
         count(*) FILTER (WHERE usable) > 0
           AND count(DISTINCT (latitude, longitude)) FILTER (WHERE usable) = 1 AS ok
  FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                  AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
        FROM device_locations)
  GROUP BY device_id
),
readings AS (
  SELECT DISTINCT s.device_id, s."TimeStamp" AS epoch_s, s.barometric_reading, s.gyrometer_x, s.gyrometer_y,
         s.wind_speed, u.latitude, u.longitude, CAST(floor(s."TimeStamp" / 60) * 60 AS BIGINT) AS window_start
  FROM recorder_samples s LEFT JOIN (SELECT * FROM located WHERE ok) u USING (device_id)
  WHERE s.barometric_reading IS NOT NULL AND isfinite(s.barometric_reading)
)
