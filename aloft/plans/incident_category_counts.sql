-- Reports and distinct drones per normalised category and label.
SELECT CASE WHEN category IS NULL OR norm = '' THEN 'unknown' ELSE norm END AS category, label,
       count(*) AS n_reports, count(DISTINCT device_id) AS n_devices
FROM (SELECT *, lower(regexp_replace(regexp_replace(category, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
      FROM incident_reports)
GROUP BY 1, 2
