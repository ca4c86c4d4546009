-- Per crash onset, the next uncrashed minute of the drone and the seconds until it.
SELECT window_start AS onset_window, device_id, recovered_window, recovered_window - window_start AS recovery_s
FROM (
  SELECT *, lag(crashed) OVER w AS prev,
         min(CASE WHEN NOT crashed THEN window_start END)
           OVER (PARTITION BY device_id ORDER BY window_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS recovered_window
  FROM status WINDOW w AS (PARTITION BY device_id ORDER BY window_start)
) WHERE crashed AND (prev IS NULL OR NOT prev)
