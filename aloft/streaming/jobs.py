"""Streaming jobs over the telemetry and alert topics.

Every job takes a streaming message DataFrame (from a broker or a file source),
a checkpoint folder and output folders. Sinks are written so that replaying a
micro-batch after a failure leaves them as they were: partitions named by the
batch or by the minute are overwritten, never appended twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aloft.functions.columns import ts_window_start, window_start
from aloft.operators import alerts as alert_ops
from aloft.operators import decode, fleet
from aloft.operators.detector import FIELDS, Detector
from aloft.operators.messages import on_time
from aloft.params import DEFAULT, DetectorParams
from aloft.sources import status_table
from aloft.sources.archive import write_archive
from aloft.sources.folders import overwrite_partitions, path_exists, read_partitions
from aloft.streaming.landed import LandedWindows

STATUS_COLUMNS = ["latitude", "longitude", "n_readings", "min_reading", "rmse", "malfunctioning", "crashed"]


def _touched(path: str, fresh: DataFrame, by: Sequence[str]) -> DataFrame:
    """All rows stored at ``path`` in the partitions that ``fresh`` touches.

    Their names are collected, a few minutes or hours for each batch, and only their folders are
    opened. So a batch takes as long after a year of landed readings as on the first day.
    """
    wanted = [tuple(row) for row in fresh.select(*by).distinct().collect()]
    return read_partitions(fresh.sparkSession, path, fresh.schema, list(by), wanted)


# ---- the fleet monitor ------------------------------------------------------------

def monitor_fleet(messages: DataFrame, out: str, checkpoint: str, params: DetectorParams = DEFAULT,
                  trigger: dict | None = None, clock: str = "arrival",
                  alert_sink: Callable[[DataFrame], None] | None = None,
                  status_sink: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """The whole monitoring job on a telemetry stream, batched by arrival minute.

    Each micro-batch: rejects go to ``out/quarantine``; accepted readings land in
    ``out/readings`` by arrival minute (``batch_start``); every minute the batch
    touched is scored again from all its landed readings, and its status, crash
    alerts and malfunction traces replace that minute's partitions in
    ``out/status``, ``out/alerts`` and ``out/archive``. Finally the status table
    ``out/fleet_status`` gets a new version with the drones of the latest minute, unless
    the batch only revised earlier ones. Empty batches write nothing. A late reading joins
    the minute it arrives in.

    ``trigger`` defaults to ``{"processingTime": "60 seconds"}``; tests pass
    ``{"availableNow": True}``. With ``clock="event"`` a reading joins the minute
    of its device time instead, and a late reading revises that minute's outputs.
    ``alert_sink`` also gets each batch's alert messages and ``status_sink`` each new
    status table, for a topic and a database; a replayed batch hands them over again.
    """
    keys, table = ["batch_start", "device_id"], status_table.status_parquet(messages.sparkSession, f"{out}/fleet_status")
    readings = LandedWindows(f"{out}/readings", "batch_start")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = decode.parse_telemetry(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if parsed.isEmpty():
                return
            overwrite_partitions(decode.rejected(parsed).withColumn("batch_id", F.lit(batch_id)),
                                  f"{out}/quarantine", ["batch_id"])
            clock_col = F.col("arrival_time") if clock == "arrival" else F.col("event_time")
            landed = (decode.accepted(parsed)
                      .withColumn("batch_start", ts_window_start(clock_col, params.window_s)))
            minutes = readings.add(landed, batch_id)
            if minutes.isEmpty():
                return
            det = Detector(minutes, keys, params)
            status = det.status().select(*keys, *STATUS_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
            overwrite_partitions(status, f"{out}/status", ["batch_start"])
            crashed = status.filter("crashed").select(*keys, "latitude", "longitude")
            alerts = alert_ops.encode_alerts(crashed, keys)
            overwrite_partitions(alerts.withColumn("batch_start", F.split("key", ":")[0].cast("long")),
                                  f"{out}/alerts", ["batch_start"])
            if alert_sink:
                alert_sink(alerts)
            write_archive(status, minutes, f"{out}/archive", keys)
            newest = status.agg(F.max("batch_start")).first()[0]
            snapshot = fleet.latest_status(status, "batch_start")
            if table.replace(status_table.as_stored(snapshot), newest) and status_sink:
                status_sink(snapshot)
            status.unpersist()
            det.release()
        finally:
            parsed.unpersist()

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


# ---- message counts ---------------------------------------------------------------------

def count_batches(messages: DataFrame, report: Callable[[str], None] = print, width_s: int = 10,
                  checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Report how many messages each micro-batch brought, and when they arrived.

    The numbers are observed while the messages pass, so nothing is grouped and no state is kept.
    Every message counts, malformed and repeated ones included.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        batch.observe(seen, F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")) \
            .write.format("noop").mode("overwrite").save()
        counted = seen.get
        report(f"batch {batch_id}: {counted['n']} messages" + (f", {counted['first']} to {counted['last']}" if counted["n"] else ""))

    writer = messages.writeStream.foreachBatch(process)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": f"{width_s} seconds"})).start()


def message_counts(messages: DataFrame, width_s: int = 10,
                   checkpoint: str | None = None, sink: str = "console",
                   trigger: dict | None = None) -> StreamingQuery:
    """Print the number of messages per ``width_s``-second arrival window, each micro-batch.

    Every message counts, malformed and repeated ones included. Counts are kept
    per window in the state store and shown in update mode as they grow. There is no
    watermark: partitions may be read at very different paces, and a window's state is one
    number.
    """
    counts = (messages
              .groupBy(F.window("timestamp", f"{width_s} seconds"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.unix_seconds(F.col("window.start")).alias("window_start"), "n"))
    writer = counts.writeStream.outputMode("update").format(sink)
    if sink == "memory":
        writer = writer.queryName("message_counts")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": f"{width_s} seconds"})).start()


# ---- event-time windows ---------------------------------------------------------------

def windowed_status(messages: DataFrame, out: str, checkpoint: str, params: DetectorParams = DEFAULT,
                    lateness_s: float = 10.0, trigger: dict | None = None) -> StreamingQuery:
    """Drone status per one-minute event window, from readings that arrived in time.

    A reading is in time if it arrived within ``lateness_s`` seconds of its window's end, by its
    own arrival time, so it does not matter in which order topic partitions are read. Each
    micro-batch lands its readings in ``out/readings`` by window and scores the windows it
    touched again from all their readings; ``out/status`` always holds the status of every
    window so far, the newest included. Replaying a batch changes nothing.
    """
    keys, readings = ["window_start", "device_id"], LandedWindows(f"{out}/readings", "window_start")

    def process(batch: DataFrame, batch_id: int) -> None:
        landed = on_time(decode.decode_telemetry(batch), params.window_s, lateness_s).select("device_id", *FIELDS) \
            .withColumn("window_start", window_start(F.col("epoch_s"), params.window_s)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            windows = readings.add(landed, batch_id)
            if not windows.isEmpty():
                det = Detector(windows, keys, params)
                overwrite_partitions(det.status().select(*keys, *STATUS_COLUMNS), f"{out}/status", ["window_start"])
                det.release()
        finally:
            landed.unpersist()

    return (messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


# ---- alert delivery ---------------------------------------------------------------------

def resume_alerts(alert_messages: DataFrame, out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Deliver decoded crash alerts to ``out`` exactly once across runs.

    The file sink records each committed batch in its log, and the checkpoint
    records the delivered position: a first run starts at the earliest message, a
    restart resumes after the last delivered one, and a replayed batch is not
    written twice.
    """
    decoded = alert_ops.decode_alerts(alert_messages)
    return (decoded.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---- per-drone upserts ------------------------------------------------------------------

def device_last_seen(messages: DataFrame, table: str, checkpoint: str, buckets: int = 16,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep first/last reading time, reading count and last arrival per drone, upserted each batch.

    A streaming aggregate (update mode) keeps the running values per drone in the
    state store; each batch's changed drones replace their rows in ``table``,
    which is partitioned by a hash bucket of the drone id so only touched
    buckets are rewritten. The merged rows are checkpointed before the rewrite.
    """
    readings = decode.decode_telemetry(messages)
    agg = readings.groupBy("device_id").agg(
        F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"),
        F.count(F.lit(1)).alias("n_readings"), F.max("arrival_time").alias("last_arrival_time"))
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(buckets)).cast("int")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The stateful batch is used several times below and must not run again for each.
        changed = batch.withColumn("bucket", bucket).checkpoint()
        if changed.isEmpty():
            return
        if path_exists(spark, table):
            old = spark.read.parquet(table).withColumn("bucket", F.col("bucket").cast("int"))
            touched = changed.select("bucket").distinct()
            kept = (old.join(touched, "bucket", "left_semi")
                    .join(changed.select("device_id"), "device_id", "left_anti"))
            merged = kept.unionByName(changed).checkpoint(eager=True)
        else:
            merged = changed
        overwrite_partitions(merged, table, ["bucket"])

    return (agg.writeStream.outputMode("update").foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


# ---- landing --------------------------------------------------------------------------------

LANDED = [*decode.READING_COLUMNS, "event_date", "event_hour", "source"]


def land_readings(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Land decoded, deduplicated readings in ``table``, partitioned by event date and hour.

    Of all copies of a reading the earliest by arrival time, partition and offset is kept,
    in whatever order the topic's partitions are read: the hours that a batch touches are
    merged with it and rewritten. A replayed or re-run batch therefore changes nothing.
    Rejects go to ``quarantine`` partitioned by batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = decode.parse_telemetry(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if parsed.isEmpty():
                return
            overwrite_partitions(decode.rejected(parsed).withColumn("batch_id", F.lit(batch_id)),
                                  quarantine, ["batch_id"])
            fresh = with_landing_columns(decode.accepted(parsed), "live")
            stored = _touched(table, fresh, ["event_date", "event_hour"])
            live, others = fresh.unionByName(stored.filter("source = 'live'")), stored.filter("source <> 'live'")
            live = with_landing_columns(decode.dedup_telemetry(live).drop("n_copies"), "live")
            merged = live.unionByName(others).checkpoint()
            overwrite_partitions(merged, table, ["event_date", "event_hour"])
        finally:
            parsed.unpersist()

    return (messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def with_landing_columns(readings: DataFrame, source: str) -> DataFrame:
    return (readings.withColumn("event_date", F.to_date("event_time"))
            .withColumn("event_hour", F.hour("event_time"))
            .withColumn("source", F.lit(source))
            .select(*LANDED))


def append_new_readings(fresh: DataFrame, table: str) -> None:
    """Append the rows of ``fresh`` whose drone and device time the landed table does not hold yet."""
    existing = _touched(table, fresh, ["event_date", "event_hour"])
    same = (fresh["device_id"] == existing["device_id"]) & (fresh["epoch_s"] == existing["epoch_s"])
    fresh = fresh.join(existing, same, "left_anti").checkpoint()
    if not fresh.isEmpty():
        (fresh.hint("rebalance", "event_date", "event_hour").write.mode("append")
         .partitionBy("event_date", "event_hour").parquet(table))
