"""Operators over the crash-alert topic and its consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft import schemas
from aloft.functions.columns import finite_or_null, integer_id, with_json_object

ALERT_COLUMNS = ["partition", "offset", "alert_time", "device_id", "latitude", "longitude"]


def encode_alerts(alerts: DataFrame, keys=("window_start", "device_id")) -> DataFrame:
    """Alert rows as topic messages: a JSON value with device_id, latitude, longitude, and a key.

    The key names the alert's window and drone, so a consumer can drop copies of
    an alert that a retried batch published again.
    """
    value = F.to_json(F.struct("device_id", "latitude", "longitude"), {"ignoreNullFields": "false"})
    key = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return alerts.select(key.alias("key"), value.alias("value"))


def decode_alerts(messages: DataFrame) -> DataFrame:
    """One row per alert message whose value is a JSON object with an integer (or integer-text) device_id."""
    parsed = with_json_object(messages.select("partition", "offset", F.col("timestamp").alias("alert_time"), "value"),
                              schemas.ALERT_JSON, "j")
    dev = integer_id(F.col("j.device_id"))
    return (parsed.filter(dev.isNotNull())
            .select("partition", "offset", "alert_time", dev.alias("device_id"),
                    finite_or_null(F.col("j.latitude")).alias("latitude"),
                    finite_or_null(F.col("j.longitude")).alias("longitude")))


def offset_bounds(messages: DataFrame) -> DataFrame:
    """First offset, one past the last offset, and message count of each partition."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("begin_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("n_messages"))


def group_positions(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Each consumer group's position on each topic partition: its latest commit, or 0 without one.

    The latest commit is the greatest committed_at, ties broken by the greatest
    next_offset. Groups and partitions are configuration-sized (portals times
    topic partitions), so their product is formed directly.
    """
    latest = (commits.groupBy("group_id", "partition")
              .agg(F.max(F.struct("committed_at", "next_offset")).getField("next_offset").alias("_pos")))
    groups = commits.select("group_id").distinct()
    grid = groups.crossJoin(F.broadcast(partitions.select("partition").distinct()))
    return (grid.join(latest, ["group_id", "partition"], "left")
            .select("group_id", "partition", F.coalesce("_pos", F.lit(0)).cast("long").alias("next_offset")))


def consumer_lag(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Messages each group still has to read on each partition: end_offset - next_offset (negative kept)."""
    pos = group_positions(commits, bounds)
    return (pos.join(bounds.select("partition", "end_offset"), "partition")
            .select("group_id", "partition", "next_offset", "end_offset",
                    (F.col("end_offset") - F.col("next_offset")).alias("lag")))


def next_alerts(alerts: DataFrame, positions: DataFrame, n: int = 1, offsets_per_bucket: int = 1024, fan: int = 32) -> DataFrame:
    """For each group, its first ``n`` pending alerts by (alert_time, partition, offset), numbered by ``rank``."""
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy("_alert")).alias("rank")
    pending = earliest_pending(alerts, positions, n, offsets_per_bucket, fan)
    return pending.select("group_id", rank, "_alert.*").filter(F.col("rank") <= n).select("group_id", "rank", *ALERT_COLUMNS)


def earliest_pending(alerts: DataFrame, positions: DataFrame, n: int, offsets_per_bucket: int, fan: int) -> DataFrame:
    """``group_id`` and ``_alert``: a few pending alerts of each group, its first ``n`` among them.

    An alert is pending when its offset is at or past the group's position on its
    partition. Alerts are gathered by ranges of offsets, the ``n`` earliest of each range by
    ``fan`` ranges, and so on up to the whole partition. Of each level a position needs only the one
    row that holds it: what lies past the position there, cut to ``n`` alerts before it leaves the row.
    So a group adds ``n`` alerts per partition and level, however far it is behind. The positions
    are few (see :func:`group_positions`) and go to every task.
    """
    alert = F.struct("alert_time", "partition", "offset", "device_id", "latitude", "longitude").alias("_alert")
    held = alerts.select("partition", F.col("offset").alias("_place"), alert)
    last = alerts.agg(F.max("offset")).first()[0] or 0
    start, width, pending = F.greatest("next_offset", F.lit(0)), offsets_per_bucket, None
    while True:
        block = F.floor(F.col("_place") / width).alias("_block")
        blocks = held.groupBy("partition", block).agg(F.sort_array(F.collect_list(F.struct("_alert", "_place"))).alias("_held"))
        wanted = positions.select("group_id", "partition", start.alias("_start"), F.floor(start / width).alias("_block"))
        past = F.slice(F.filter("_held", lambda one: one["_place"] >= F.col("_start")), 1, n)
        found = blocks.join(F.broadcast(wanted), ["partition", "_block"]).select("group_id", F.inline(past)).drop("_place")
        pending = found if pending is None else pending.unionByName(found)
        last //= width
        if last == 0:
            return pending
        held = blocks.select("partition", F.col("_block").alias("_place"), F.explode(F.slice("_held._alert", 1, n)).alias("_alert"))
        start, width = F.floor(start / width) + 1, fan


def missed_alerts(wanted: DataFrame, sent: DataFrame) -> DataFrame:
    """The rows of ``wanted`` (window_start, device_id) whose drone has no alert in ``sent`` since the window began.

    Only each drone's last alert matters, so a drone with very many alerts costs one row.
    """
    last = sent.groupBy(F.col("device_id").alias("_device")).agg(F.unix_seconds(F.max("alert_time")).alias("_last"))
    told = (F.col("device_id") == F.col("_device")) & (F.col("_last") >= F.col("window_start"))
    return wanted.join(last, told, "left_anti")
