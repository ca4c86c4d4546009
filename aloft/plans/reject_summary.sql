-- Rejects per partition, arrival hour and reason, with the hour's message count. Follows the rejects statement.
SELECT r."partition", r.hour_start, r.reason, r.n_rejected, m.n_messages, r.n_rejected / m.n_messages AS reject_share
FROM (SELECT "partition", CAST(floor(epoch_us(arrival_time) / 3600000000) * 3600 AS BIGINT) AS hour_start, reason,
             count(*) AS n_rejected
      FROM rejects GROUP BY ALL) r
JOIN (SELECT "partition", CAST(floor(epoch_us("timestamp") / 3600000000) * 3600 AS BIGINT) AS hour_start,
             count(*) AS n_messages
      FROM telemetry_log GROUP BY ALL) m USING ("partition", hour_start)
