-- Per normalised category: labelled reports, flagged ones, and confirmed ones among the flagged.
SELECT category, count(*) AS n_reports, count(*) FILTER (WHERE flag) AS n_flagged,
       count(*) FILTER (WHERE flag AND label = 1) AS n_flagged_confirmed,
       CASE WHEN count(*) FILTER (WHERE flag) > 0
            THEN count(*) FILTER (WHERE flag AND label = 1) / count(*) FILTER (WHERE flag) END AS precision
FROM (
  SELECT CASE WHEN r.category IS NULL OR norm = '' THEN 'unknown' ELSE norm END AS category, r.label,
         coalesce(s.malfunctioning OR s.crashed, false) AS flag
  FROM (SELECT *, lower(regexp_replace(regexp_replace(category, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm
        FROM incident_reports) r
  LEFT JOIN status s ON s.device_id = r.device_id AND s.window_start = epoch(r.window_start)
  WHERE r.label IS NOT NULL
) GROUP BY category
