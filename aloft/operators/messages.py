"""Operators over the raw message log: arrival windows, blocks, lateness and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.columns import ts_window_start, unix_seconds_double, window_start
from aloft.operators.ordinal import positioned


def message_counts(messages: DataFrame, width_s: int = 10) -> DataFrame:
    """Messages per tumbling arrival window of ``width_s`` seconds, every message counted."""
    return (messages.groupBy(ts_window_start(F.col("timestamp"), width_s).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def late_readings(readings: DataFrame, width_s: int = 60, lateness_s: float = 10.0) -> DataFrame:
    """Accepted readings that arrived at or after their event window's end plus ``lateness_s``."""
    ws = F.col("window_start")
    arrival = unix_seconds_double(F.col("arrival_time"))
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return (readings.withColumn("window_start", window_start(F.col("epoch_s"), width_s))
            .filter(arrival >= ws + F.lit(width_s) + F.lit(lateness_s))
            .select("partition", "offset", "device_id", "window_start", "event_time", "arrival_time",
                    lag.alias("lag_s")))


def on_time(readings: DataFrame, width_s: int = 60, lateness_s: float = 10.0) -> DataFrame:
    """Readings that arrived before their event window's end plus ``lateness_s``."""
    ws = window_start(F.col("epoch_s"), width_s)
    return readings.filter(unix_seconds_double(F.col("arrival_time")) < ws + F.lit(width_s) + F.lit(lateness_s))


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per partition: exact count and maximum, approximate 50th/95th/99th percentile of arrival lag.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a hot
    partition is summarised in pieces; every returned value is an observed lag
    within 1/accuracy of its target rank.
    """
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (readings.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(lag).alias("max_lag"))
            .select("partition", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_lag"))


def reject_summary(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rejects per partition, arrival hour and reason, with the share of that hour's messages."""
    hour = ts_window_start(F.col("timestamp"), 3600).alias("hour_start")
    totals = messages.groupBy("partition", hour).agg(F.count(F.lit(1)).alias("n_messages"))
    rej = (rejects.groupBy("partition", ts_window_start(F.col("arrival_time"), 3600).alias("hour_start"), "reason")
           .agg(F.count(F.lit(1)).alias("n_rejected")))
    return (rej.join(totals, ["partition", "hour_start"])
            .select("partition", "hour_start", "reason", "n_rejected", "n_messages",
                    (F.col("n_rejected") / F.col("n_messages")).alias("reject_share")))


def low_reading_blocks(parsed: DataFrame, size: int = 100, below: float = 370.0,
                       offsets_per_bucket: int = 65536) -> DataFrame:
    """For each full block of ``size`` messages per partition (in offset order), the lowest accepted reading.

    Messages are numbered per partition by offset without sorting a partition in
    one task: offsets are cut into ranges of ``offsets_per_bucket``, numbered
    within a range, and shifted by the counts of the earlier ranges.
    """
    msgs = parsed.select("partition", "offset", F.when(F.col("reason").isNull(), F.col("barometric_reading"))
                         .alias("_b"))
    rows, *_ = positioned(msgs, ["partition"], [F.col("offset")],
                         F.floor(F.col("offset") / F.lit(offsets_per_bucket)), "pos")
    blocks = (rows.groupBy("partition", F.floor(F.col("pos") / F.lit(size)).cast("long").alias("block"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count("_b").cast("int").alias("n_accepted"),
                   F.min("_b").alias("min_reading")))
    return (blocks.filter(F.col("_n") == size)
            .select("partition", "block", "n_accepted", "min_reading",
                    F.coalesce(F.col("min_reading") < F.lit(below), F.lit(False)).alias("is_low")))


def approx_top_talkers(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Drones that sent at least ``share`` of all accepted readings.

    Counts per drone are combined before the shuffle (a hot drone costs one row
    per task), so they are exact; the total is their sum, one row joined back.
    """
    per_device = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_readings"))
    total = per_device.agg(F.sum("n_readings").alias("_total"))
    return (per_device.crossJoin(F.broadcast(total))
            .filter(F.col("n_readings") >= F.lit(share) * F.col("_total"))
            .select("device_id", "n_readings", (F.col("n_readings") / F.col("_total")).alias("share")))


def active_devices(readings: DataFrame, width_s: int = 60) -> DataFrame:
    """Distinct drones per event window, counted in two aggregation steps (so no set is held per window)."""
    ws = window_start(F.col("epoch_s"), width_s).alias("window_start")
    return (readings.select(ws, "device_id").distinct()
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_devices")))
