-- Messages that are not accepted, with the first rule each fails. A NaN value token is read as null,
-- which fails the same rule (not finite) as NaN itself.
WITH parsed AS (
  SELECT "partition", "offset", "timestamp" AS arrival_time, value,
         CASE WHEN json_valid(cleaned) AND json_type(cleaned::JSON) = 'OBJECT' THEN cleaned::JSON END AS j
  FROM (SELECT *, regexp_replace(value, ':(\s*)NaN(\s*[,}])', ':\1null\2', 'g') AS cleaned FROM telemetry_log)
), typed AS (
  SELECT *,
         CASE WHEN json_type(j, '$.device_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.device_id' AS BIGINT)
              WHEN json_type(j, '$.device_id') = 'VARCHAR' AND regexp_matches(j ->> '$.device_id', '^\s*-?[0-9]+\s*$')
                THEN TRY_CAST(trim(j ->> '$.device_id') AS BIGINT) END AS device_id,
         CASE WHEN json_type(j, '$.TimeStamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.TimeStamp')::DOUBLE END AS epoch_s,
         CASE WHEN json_type(j, '$.barometric_reading') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN (j ->> '$.barometric_reading')::DOUBLE END AS baro
  FROM parsed
)
SELECT "partition", "offset", arrival_time, reason, value FROM (
  SELECT *, CASE WHEN j IS NULL THEN 'malformed'
                 WHEN device_id IS NULL THEN 'bad_device_id'
                 WHEN epoch_s IS NULL OR NOT isfinite(epoch_s) THEN 'bad_time'
                 WHEN baro IS NULL OR NOT isfinite(baro) THEN 'bad_reading' END AS reason
  FROM typed
) WHERE reason IS NOT NULL
