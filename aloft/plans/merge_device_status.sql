-- Each drone's latest minute, plus the stored rows of drones that did not report (copies collapsed).
SELECT device_id, window_start, latitude, longitude, malfunctioning, crashed
FROM status QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY window_start DESC) = 1
UNION ALL
SELECT DISTINCT device_id, CAST(NULL AS BIGINT), latitude, longitude, malfunctioning, crashed
FROM fleet_status WHERE device_id NOT IN (SELECT device_id FROM status)
