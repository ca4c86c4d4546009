-- The (TimeStamp, barometric_reading) pairs of each archived trace as readings of one series, named by its hash;
-- pairs with a null or NaN reading are left out.
readings AS (
  SELECT rid AS device_id, CAST(floor(list_min("TimeStamp") / 60) * 60 AS BIGINT) AS window_start,
         "TimeStamp"[k] AS epoch_s, barometric_reading[k] AS barometric_reading,
         CAST(NULL AS DOUBLE) AS gyrometer_x, CAST(NULL AS DOUBLE) AS gyrometer_y, CAST(NULL AS DOUBLE) AS wind_speed,
         CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
  FROM archive_rows, range(1, least(len("TimeStamp"), len(barometric_reading)) + 1) AS g(k)
  WHERE barometric_reading[k] IS NOT NULL AND NOT isnan(barometric_reading[k])
)
