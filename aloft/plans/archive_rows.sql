-- Distinct archived traces, each named by a hash of its content.
archive_rows AS (
  SELECT hash(device_id, barometric_reading, latitude, longitude, gyrometer_x, gyrometer_y, wind_speed, "TimeStamp",
              malfunctioning, crashed) AS rid, *
  FROM (SELECT DISTINCT * FROM trace_archive)
)
