-- Template points inside the observed span around the trough, numbered k.
SELECT window_start, device_id, CAST(k AS INTEGER) AS k, CAST(j AS INTEGER) AS j, g AS offset_s, y AS expected
FROM kept
