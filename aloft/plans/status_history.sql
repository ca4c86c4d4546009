-- Drone-minutes whose flags differ from the drone's previous reported minute.
SELECT window_start, device_id, malfunctioning, crashed, prev_malfunctioning, prev_crashed FROM (
  SELECT window_start, device_id, malfunctioning, crashed,
         lag(malfunctioning) OVER w AS prev_malfunctioning, lag(crashed) OVER w AS prev_crashed
  FROM status WINDOW w AS (PARTITION BY device_id ORDER BY window_start)
) WHERE (prev_malfunctioning IS NULL AND (malfunctioning OR crashed))
     OR (prev_malfunctioning IS NOT NULL AND (malfunctioning <> prev_malfunctioning OR crashed <> prev_crashed))
