-- One position per drone: the agreed usable position, or nulls when none or disagreeing.
SELECT device_id,
       CASE WHEN ok THEN lat0 END AS latitude, CASE WHEN ok THEN lon0 END AS longitude, ok AS valid,
       CAST(n_rows AS INTEGER) AS n_rows
FROM (
  SELECT device_id, count(*) AS n_rows,
         min(latitude) FILTER (WHERE usable) AS lat0, min(longitude) FILTER (WHERE usable) AS lon0,
         coalesce(count(*) FILTER (WHERE usable) > 0
                  AND count(DISTINCT (latitude, longitude)) FILTER (WHERE usable) = 1, false) AS ok
  FROM (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
                  AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0) AS usable
        FROM device_locations)
  GROUP BY device_id
)
