-- The dashboard's totals.
SELECT count(*) AS n_all, count(*) FILTER (WHERE malfunctioning) AS n_malfunctioning,
       count(*) FILTER (WHERE crashed) AS n_crashed
FROM fleet_status
