-- Crashed drone-minutes whose drone has no decodable alert since the minute began.
SELECT window_start, device_id, latitude, longitude FROM status
WHERE crashed AND NOT EXISTS (
    SELECT 1 FROM alerts WHERE alerts.device_id = status.device_id AND epoch(alerts.alert_time) >= status.window_start)
