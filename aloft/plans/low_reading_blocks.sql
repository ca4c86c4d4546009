-- Full blocks of 100 messages per partition in offset order, with their lowest accepted reading.
SELECT "partition", block, CAST(count(r.barometric_reading) AS INTEGER) AS n_accepted,
       min(r.barometric_reading) AS min_reading, coalesce(min(r.barometric_reading) < 370, false) AS is_low
FROM (
  SELECT "partition", "offset", (row_number() OVER (PARTITION BY "partition" ORDER BY "offset") - 1) // 100 AS block
  FROM telemetry_log
) m LEFT JOIN readings r USING ("partition", "offset")
GROUP BY "partition", block HAVING count(*) = 100
