-- Each portal's position and lag on each alert-topic partition.
WITH latest AS (
  SELECT group_id, "partition", arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM alert_commits GROUP BY group_id, "partition"
), bounds AS (
  SELECT "partition", max("offset") + 1 AS end_offset FROM alert_log GROUP BY "partition"
)
SELECT g.group_id, b."partition", coalesce(l.next_offset, 0) AS next_offset, b.end_offset,
       b.end_offset - coalesce(l.next_offset, 0) AS lag
FROM (SELECT DISTINCT group_id FROM alert_commits) g CROSS JOIN bounds b
LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = b."partition"
