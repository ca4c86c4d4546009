-- The ten drones with the most readings per minute, ties by id.
SELECT window_start, CAST(rank AS INTEGER) AS rank, device_id, n_readings FROM (
  SELECT window_start, device_id, n_readings,
         row_number() OVER (PARTITION BY window_start ORDER BY n_readings DESC, device_id) AS rank
  FROM (SELECT window_start, device_id, CAST(count(*) AS INTEGER) AS n_readings
        FROM readings GROUP BY window_start, device_id)
) WHERE rank <= 10
