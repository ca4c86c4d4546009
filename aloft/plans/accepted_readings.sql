-- Accepted telemetry readings, stated for DuckDB over the telemetry_log view.
-- A message is accepted when its value is a JSON object with an integer (or
-- integer-text) device_id and finite TimeStamp and barometric_reading.
accepted_readings AS (
  SELECT "partition", "offset", "timestamp" AS arrival_time, j,
         json_type(j, '$.device_id') AS id_type,
         j ->> '$.device_id' AS id_text
  FROM (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM telemetry_log
  )
  WHERE j IS NOT NULL
),
typed_readings AS (
  SELECT "partition", "offset", arrival_time,
         CASE WHEN id_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(id_text AS BIGINT)
              WHEN id_type = 'VARCHAR' AND regexp_matches(id_text, '^\s*-?[0-9]+\s*$')
                THEN TRY_CAST(trim(id_text) AS BIGINT) END AS device_id,
         CASE WHEN json_type(j, '$.TimeStamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.TimeStamp')::DOUBLE END AS epoch_s,
         CASE WHEN json_type(j, '$.barometric_reading') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.barometric_reading')::DOUBLE END AS barometric_reading,
         CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.latitude')::DOUBLE END AS latitude,
         CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.longitude')::DOUBLE END AS longitude,
         CASE WHEN json_type(j, '$.gyrometer_x') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.gyrometer_x')::DOUBLE END AS gyrometer_x,
         CASE WHEN json_type(j, '$.gyrometer_y') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.gyrometer_y')::DOUBLE END AS gyrometer_y,
         CASE WHEN json_type(j, '$.wind_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.wind_speed')::DOUBLE END AS wind_speed
  FROM accepted_readings
),
readings AS (
  SELECT *, CAST(floor(epoch_s / 60) * 60 AS BIGINT) AS window_start
  FROM typed_readings
  WHERE device_id IS NOT NULL AND epoch_s IS NOT NULL AND isfinite(epoch_s)
    AND barometric_reading IS NOT NULL AND isfinite(barometric_reading)
)
