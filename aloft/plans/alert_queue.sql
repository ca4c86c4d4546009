-- For each portal, its first ten pending alerts by (alert_time, partition, offset). Follows the decoded alerts CTE.
WITH positions AS (
  SELECT g.group_id, p."partition",
         coalesce((SELECT arg_max(c.next_offset, (c.committed_at, c.next_offset)) FROM alert_commits c
                   WHERE c.group_id = g.group_id AND c."partition" = p."partition"), 0) AS next_offset
  FROM (SELECT DISTINCT group_id FROM alert_commits) g, (SELECT DISTINCT "partition" FROM alert_log) p
)
SELECT group_id, CAST(rk AS INTEGER) AS rank, "partition", "offset", alert_time, device_id, latitude, longitude FROM (
  SELECT p.group_id, a.*, row_number() OVER (PARTITION BY p.group_id
                                             ORDER BY a.alert_time, a."partition", a."offset") AS rk
  FROM positions p JOIN alerts a ON a."partition" = p."partition" AND a."offset" >= p.next_offset
) WHERE rk <= 10
