"""Streaming jobs run to completion over the stored topics.

Each function reads a stored topic as a file stream (the same columns a broker
gives), runs its streaming job with ``availableNow`` until the topic is
consumed, and returns what the job wrote, read back. Checkpoints and outputs go
to a fresh run folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.columns import epoch_to_timestamp
from aloft.operators import backfill as backfill_ops
from aloft.plans.backfill import attach_locations
from aloft.session import run_dir
from aloft.sources.tables import stream_table
from aloft.streaming import jobs

DONE = {"availableNow": True}
STATUS = ["latitude", "longitude", "n_readings", "min_reading", "rmse", "malfunctioning", "crashed"]


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def monitor_fleet(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The monitoring job over the whole telemetry topic: status per arrival minute and drone.

    Side outputs (quarantine, alerts, archive, status table) are left in ``out``.
    """
    out = out or run_dir(spark, "monitor_fleet")
    _run(jobs.monitor_fleet(stream_table(spark, tables, "telemetry_log"), out, f"{out}/_checkpoint",
                            trigger=DONE))
    return (spark.read.parquet(f"{out}/status")
            .select(F.col("batch_start").cast("long").alias("batch_start"), "device_id", *STATUS))


def windowed_status(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Drone status per one-minute event window from the stream, with ten seconds of allowed lateness."""
    out = out or run_dir(spark, "windowed_status")
    _run(jobs.windowed_status(stream_table(spark, tables, "telemetry_log"), out, f"{out}/_checkpoint",
                              trigger=DONE))
    return (spark.read.parquet(f"{out}/status")
            .select(F.col("window_start").cast("long").alias("window_start"), "device_id", *STATUS))


def resume_alerts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Deliver the alert topic exactly once: a first run, then a resumed run that finds nothing new."""
    out = out or run_dir(spark, "resume_alerts")
    for _ in range(2):
        _run(jobs.resume_alerts(stream_table(spark, tables, "alert_log"), f"{out}/delivered", f"{out}/_checkpoint",
                                trigger=DONE))
    return spark.read.parquet(f"{out}/delivered").select(
        "partition", "offset", "alert_time", "device_id", "latitude", "longitude")


def device_last_seen(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per drone: first and last reading time, readings and last arrival, upserted as telemetry streams in."""
    out = out or run_dir(spark, "device_last_seen")
    _run(jobs.device_last_seen(stream_table(spark, tables, "telemetry_log"), f"{out}/table", f"{out}/_checkpoint",
                               trigger=DONE))
    return spark.read.parquet(f"{out}/table").select(
        "device_id", "first_epoch_s", "last_epoch_s", "n_readings", "last_arrival_time")


def _land(spark: SparkSession, tables: str, out: str) -> None:
    _run(jobs.land_readings(stream_table(spark, tables, "telemetry_log"), f"{out}/readings", f"{out}/quarantine",
                            f"{out}/_checkpoint", trigger=DONE))


def land_readings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Decoded, deduplicated readings landed by event date and hour, read back after the topic is consumed."""
    out = out or run_dir(spark, "land_readings")
    _land(spark, tables, out)
    cols = [c for c in jobs.LANDED if c != "source"]
    return spark.read.parquet(f"{out}/readings").select(*cols)


def merge_backfill_readings(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Add flight-recorder readings that the landed table lacks (matched on drone and device time).

    Each distinct recorder row without a landed reading at the same drone and
    device time is added once; running the merge again adds nothing.
    """
    out = out or run_dir(spark, "merge_backfill_readings")
    _land(spark, tables, out)
    recorder = backfill_ops.recorder_readings(attach_locations(spark, tables))
    fresh = (recorder.withColumn("event_time", epoch_to_timestamp(F.col("epoch_s")))
             .withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("long"))
             .withColumn("arrival_time", F.lit(None).cast("timestamp")))
    fresh = jobs.with_landing_columns(fresh, "recorder")
    jobs.append_new_readings(fresh, f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").select(
        "device_id", "epoch_s", "event_time", "latitude", "longitude", "barometric_reading", "gyrometer_x",
        "gyrometer_y", "wind_speed", "event_date", "event_hour", "partition", "offset", "arrival_time", "source")
