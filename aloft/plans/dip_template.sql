-- The dip template of every candidate on its own grid of L points.
SELECT c.window_start, c.device_id, CAST(g.j AS INTEGER) AS j,
       CASE WHEN c.l_points = 1 THEN -10.0 ELSE g.j * (20.0 / (c.l_points - 1)) - 10 END AS offset_s,
       400 - 100 * (exp(-((2 * CASE WHEN c.l_points = 1 THEN -10.0 ELSE g.j * (20.0 / (c.l_points - 1)) - 10 END)
                          * (2 * CASE WHEN c.l_points = 1 THEN -10.0 ELSE g.j * (20.0 / (c.l_points - 1)) - 10 END))
                        / 2) / sqrt(2 * pi())) AS expected
FROM (SELECT * FROM series JOIN spans USING (window_start, device_id) WHERE m >= 0 AND m <= 370) c,
     range(0, c.l_points) AS g(j)
