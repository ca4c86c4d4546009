-- Consecutive malfunctioning minutes of a drone merged into episodes.
SELECT device_id, min(window_start) AS first_window, max(window_start) AS last_window,
       CAST(count(*) AS INTEGER) AS n_windows, min(rmse) AS min_rmse
FROM (
  SELECT *, window_start - 60 * row_number() OVER (PARTITION BY device_id ORDER BY window_start) AS island
  FROM status WHERE malfunctioning
) GROUP BY device_id, island
