-- When each drone was lowest in each minute, and how many readings share that value.
SELECT window_start, device_id, t0 AS trough_s, m AS min_reading, CAST(n_ties AS INTEGER) AS n_ties FROM series
