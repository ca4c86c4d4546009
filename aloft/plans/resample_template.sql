-- Each context reading of a scored series beside the template value stretched to it.
SELECT window_start, device_id, CAST(i AS INTEGER) AS i, b AS observed, expected FROM errors
