-- Labelled operator reports per detector verdict and label.
SELECT coalesce(s.malfunctioning OR s.crashed, false) AS flagged, r.label, count(*) AS n_reports
FROM incident_reports r
LEFT JOIN status s ON s.device_id = r.device_id AND s.window_start = epoch(r.window_start)
WHERE r.label IS NOT NULL
GROUP BY 1, 2
