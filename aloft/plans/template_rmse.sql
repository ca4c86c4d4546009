-- Root mean square error of each scored series against its stretched template.
SELECT window_start, device_id, CAST(any_value(s_points) AS INTEGER) AS s,
       sqrt(sum(err * err) / any_value(s_points)) AS rmse
FROM errors GROUP BY window_start, device_id
