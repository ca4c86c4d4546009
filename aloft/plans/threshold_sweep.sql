-- Scored drone-minutes and those below each error threshold.
SELECT t.max_rmse, (SELECT count(*) FROM status WHERE rmse IS NOT NULL) AS n_scored,
       (SELECT count(*) FROM status WHERE rmse < t.max_rmse) AS n_flagged
FROM (VALUES (5.0), (7.0), (9.0), (11.0), (13.0), (15.0), (20.0)) AS t(max_rmse)
