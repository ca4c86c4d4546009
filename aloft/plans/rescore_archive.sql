-- The detector's verdict on each distinct archived trace, beside the archived flag. Follows the status CTE.
SELECT a.device_id, CAST(floor(list_min(a."TimeStamp") / 60) * 60 AS BIGINT) AS window_start, s.n_readings,
       s.min_reading, s.rmse, s.malfunctioning, s.crashed, a.malfunctioning AS was_malfunctioning
FROM archive_rows a LEFT JOIN status s ON s.device_id = a.rid
