-- Drones added, removed or changed between the stored status table and the latest minute.
WITH new AS (
  SELECT device_id, malfunctioning, crashed FROM status WHERE window_start = (SELECT max(window_start) FROM status)
), old AS (
  SELECT device_id, count(*) AS pairs, min(malfunctioning::INT) AS m, min(crashed::INT) AS c
  FROM (SELECT DISTINCT device_id, malfunctioning, crashed FROM fleet_status) GROUP BY device_id
)
SELECT coalesce(n.device_id, o.device_id) AS device_id,
       CASE WHEN o.device_id IS NULL THEN 'added' WHEN n.device_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.malfunctioning, n.crashed
FROM new n FULL OUTER JOIN old o ON n.device_id = o.device_id
WHERE o.device_id IS NULL OR n.device_id IS NULL
   OR NOT (o.pairs = 1 AND o.m = n.malfunctioning::INT AND o.c = n.crashed::INT)
