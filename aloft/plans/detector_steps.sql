-- The detector's steps, stated row by row with window functions and an explicit
-- scan of the template grid. Follows a CTE named readings.
numbered AS (
  SELECT window_start, device_id, epoch_s AS t, barometric_reading AS b, latitude, longitude,
         gyrometer_x, gyrometer_y, wind_speed,
         row_number() OVER w - 1 AS pos,
         count(*) OVER (PARTITION BY window_start, device_id) AS n,
         min(barometric_reading) OVER (PARTITION BY window_start, device_id) AS m
  FROM readings
  WINDOW w AS (PARTITION BY window_start, device_id
               ORDER BY epoch_s, barometric_reading, gyrometer_x NULLS FIRST, gyrometer_y NULLS FIRST,
                        wind_speed NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
),
series AS (
  SELECT window_start, device_id, any_value(n) AS n, any_value(m) AS m,
         min(latitude) AS latitude, min(longitude) AS longitude,
         count(*) FILTER (WHERE b = m) AS n_ties,
         min(t) FILTER (WHERE b = m) AS t0,
         max(t) FILTER (WHERE pos = n // 2) AS mid
  FROM numbered GROUP BY window_start, device_id
),
spans AS (
  SELECT x.window_start, x.device_id,
         count(*) FILTER (WHERE x.t > s.mid - 10 AND x.t < s.mid + 10) AS l_points,
         count(*) FILTER (WHERE x.t > s.t0 - 10 AND x.t < s.t0 + 10) AS s_points,
         min(x.t) FILTER (WHERE x.t > s.t0 - 10 AND x.t < s.t0 + 10) - any_value(s.t0) AS lo,
         max(x.t) FILTER (WHERE x.t > s.t0 - 10 AND x.t < s.t0 + 10) - any_value(s.t0) AS hi,
         min(x.pos) FILTER (WHERE x.t > s.t0 - 10 AND x.t < s.t0 + 10) AS first_pos
  FROM numbered x JOIN series s USING (window_start, device_id)
  GROUP BY x.window_start, x.device_id
),
scorable AS (
  SELECT * FROM series JOIN spans USING (window_start, device_id)
  WHERE m >= 0 AND m <= 370 AND n_ties = 1
),
grid AS (
  SELECT c.window_start, c.device_id, c.lo, c.hi, g.j,
         CASE WHEN c.l_points = 1 THEN -10.0 ELSE g.j * (20.0 / (c.l_points - 1)) - 10 END AS g
  FROM scorable c, range(0, c.l_points) AS g(j)
),
kept AS (
  SELECT window_start, device_id, j, g,
         row_number() OVER (PARTITION BY window_start, device_id ORDER BY j) - 1 AS k,
         count(*) OVER (PARTITION BY window_start, device_id) AS k_kept,
         400 - 100 * (exp(-((2 * g) * (2 * g)) / 2) / sqrt(2 * pi())) AS y
  FROM grid WHERE g > lo AND g <= hi
),
context AS (
  SELECT x.window_start, x.device_id, x.pos - c.first_pos AS i, x.b, c.s_points
  FROM numbered x JOIN scorable c USING (window_start, device_id)
  WHERE x.t > c.t0 - 10 AND x.t < c.t0 + 10
),
stretched AS (
  SELECT c.*, kk.k_kept,
         CASE WHEN c.s_points = 1 THEN 0.0 ELSE (c.i * (kk.k_kept - 1))::DOUBLE / (c.s_points - 1) END AS x
  FROM context c JOIN (SELECT DISTINCT window_start, device_id, k_kept FROM kept) kk USING (window_start, device_id)
  WHERE kk.k_kept >= 2
),
errors AS (
  SELECT s.window_start, s.device_id, s.s_points, s.i, s.b,
         a.y + (s.x - floor(s.x)) * (z.y - a.y) AS expected,
         s.b - (a.y + (s.x - floor(s.x)) * (z.y - a.y)) AS err
  FROM stretched s
  JOIN kept a ON a.window_start = s.window_start AND a.device_id = s.device_id AND a.k = floor(s.x)
  JOIN kept z ON z.window_start = s.window_start AND z.device_id = s.device_id AND z.k = ceil(s.x)
),
scores AS (
  SELECT window_start, device_id, sqrt(sum(err * err) / any_value(s_points)) AS rmse
  FROM errors GROUP BY window_start, device_id
)
