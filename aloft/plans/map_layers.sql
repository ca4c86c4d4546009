-- The fleet map's three overlapping point layers.
SELECT 'all' AS layer, device_id, latitude, longitude FROM fleet_status
UNION ALL SELECT 'malfunctioning', device_id, latitude, longitude FROM fleet_status WHERE malfunctioning
UNION ALL SELECT 'crashed', device_id, latitude, longitude FROM fleet_status WHERE crashed
