-- Minutes, faults and operator reports per drone, over live, recorded and archived minutes.
WITH archived AS (
    SELECT device_id, list_min([t FOR t IN TimeStamp IF isfinite(t)]) AS first_s, malfunctioning, crashed FROM trace_archive),
minutes AS (
    SELECT device_id, window_start, malfunctioning, crashed FROM status
    UNION ALL SELECT device_id, window_start, malfunctioning, crashed FROM recorded
    UNION ALL SELECT device_id, CAST(floor(first_s / 60) * 60 AS BIGINT), malfunctioning, crashed FROM archived),
drones AS (SELECT device_id FROM minutes UNION SELECT device_id FROM incident_reports)
SELECT device_id,
    (SELECT count(DISTINCT window_start) FROM minutes m WHERE m.device_id = d.device_id) AS n_minutes,
    (SELECT count(DISTINCT window_start) FROM minutes m WHERE m.device_id = d.device_id AND malfunctioning) AS n_malfunctioning,
    (SELECT count(DISTINCT window_start) FROM minutes m WHERE m.device_id = d.device_id AND crashed) AS n_crashed,
    (SELECT max(window_start) FROM minutes m WHERE m.device_id = d.device_id AND (malfunctioning OR crashed)) AS last_fault,
    (SELECT count(*) FROM incident_reports r WHERE r.device_id = d.device_id) AS n_reports,
    (SELECT count(*) FROM incident_reports r WHERE r.device_id = d.device_id AND label = 1) AS n_confirmed,
    (SELECT count(*) FROM incident_reports r WHERE r.device_id = d.device_id AND label = 0) AS n_refuted
FROM drones d
