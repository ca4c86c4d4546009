-- Decodable crash alerts with partition and offset.
SELECT "partition", "offset", "timestamp" AS alert_time, device_id, latitude, longitude FROM (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_type(j, '$.device_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.device_id' AS BIGINT)
              WHEN json_type(j, '$.device_id') = 'VARCHAR' AND regexp_matches(j ->> '$.device_id', '^\s*-?[0-9]+\s*$')
                THEN TRY_CAST(trim(j ->> '$.device_id') AS BIGINT) END AS device_id,
         CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.latitude')::DOUBLE END
           AS latitude,
         CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j ->> '$.longitude')::DOUBLE END
           AS longitude
  FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
        FROM alert_log)
) WHERE device_id IS NOT NULL
