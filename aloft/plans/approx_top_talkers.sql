-- Drones that sent at least one percent of all accepted readings (exact counts).
SELECT device_id, n AS n_readings, n / total AS share
FROM (SELECT device_id, count(*) AS n, sum(count(*)) OVER () AS total FROM readings GROUP BY device_id)
WHERE n >= 0.01 * total
