-- Accepted readings that arrived before their minute's end plus ten seconds.
on_time AS (
  SELECT * FROM readings WHERE epoch_us(arrival_time) / 1e6 < window_start + 60 + 10
)
