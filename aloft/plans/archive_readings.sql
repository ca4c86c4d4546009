-- Distinct archived traces unpacked into time-ordered (TimeStamp, barometric_reading) pairs, paired by position.
WITH numbered AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM trace_archive)
), pairs AS (
  SELECT rid, device_id, CAST(floor(list_min("TimeStamp") / 60) * 60 AS BIGINT) AS window_start,
         "TimeStamp"[k] AS epoch_s, barometric_reading[k] AS b
  FROM numbered, range(1, least(len("TimeStamp"), len(barometric_reading)) + 1) AS g(k)
)
SELECT device_id, window_start,
       CAST(row_number() OVER (PARTITION BY rid ORDER BY epoch_s, b NULLS FIRST) - 1 AS INTEGER) AS i,
       epoch_s, b AS barometric_reading
FROM pairs
