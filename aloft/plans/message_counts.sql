-- Messages per ten-second arrival window.
SELECT CAST(floor(epoch_us("timestamp") / 10000000) * 10 AS BIGINT) AS window_start, count(*) AS n
FROM telemetry_log GROUP BY 1
