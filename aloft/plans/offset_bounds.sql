-- First offset, one past the last, and message count per alert-topic partition.
SELECT "partition", min("offset") AS begin_offset, max("offset") + 1 AS end_offset, count(*) AS n_messages
FROM alert_log GROUP BY "partition"
