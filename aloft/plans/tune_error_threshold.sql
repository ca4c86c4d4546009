-- Labelled drone-minutes by label and flag at the threshold in use and just above each of their errors.
WITH labelled AS (
  SELECT s.rmse, r.real
  FROM (SELECT device_id, epoch(window_start) AS window_start, count_if(label = 1) > count_if(label = 0) AS real
        FROM incident_reports WHERE label IS NOT NULL
        GROUP BY ALL HAVING count_if(label = 1) <> count_if(label = 0)) r
  JOIN status s ON s.device_id = r.device_id AND s.window_start = r.window_start
  WHERE NOT s.crashed
),
thresholds AS (
  SELECT 11.0::DOUBLE AS max_rmse
  UNION
  SELECT CAST(floor(CAST(rmse AS DECIMAL(38, 12)) * 100) + 1 AS DOUBLE) / 100 FROM labelled WHERE rmse IS NOT NULL
),
outcomes AS (
  SELECT t.max_rmse,
         count_if(l.real AND coalesce(l.rmse < t.max_rmse, false)) AS n_caught,
         count_if(l.real AND NOT coalesce(l.rmse < t.max_rmse, false)) AS n_missed,
         count_if(NOT l.real AND coalesce(l.rmse < t.max_rmse, false)) AS n_false,
         count_if(NOT l.real AND NOT coalesce(l.rmse < t.max_rmse, false)) AS n_spared
  FROM thresholds t LEFT JOIN labelled l ON true
  GROUP BY t.max_rmse
)
SELECT *, row_number() OVER (ORDER BY n_caught * n_spared - n_missed * n_false DESC, max_rmse) = 1 AS best FROM outcomes
