-- Each accepted reading in the two one-minute windows, sliding by 30 seconds, that hold it.
sliding AS (
  SELECT r.* EXCLUDE (window_start), CAST(floor(epoch_s / 30) * 30 AS BIGINT) - k * 30 AS window_start
  FROM readings r, (VALUES (0), (1)) AS s(k)
)
