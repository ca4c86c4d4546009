"""Jobs over flight-recorder uploads and the home-location lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.operators import backfill as ops
from aloft.operators import series
from aloft.plans.telemetry import STATUS, status_of
from aloft.session import run_dir
from aloft.sources.tables import read_table


def read_locations(spark: SparkSession, tables: str) -> DataFrame:
    """The home-location lookup: one position per drone, with validity and row count."""
    return ops.clean_locations(read_table(spark, tables, "device_locations"))


def load_locations(spark: SparkSession, csv: str, quarantine: str) -> DataFrame:
    """The same lookup from the file of home locations; lines that cannot be read are added to ``quarantine``."""
    rows, broken = ops.read_locations_csv(spark, csv)
    broken.write.mode("append").parquet(quarantine)
    return ops.clean_locations(rows)


def attach_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Every flight-recorder sample with its drone's home coordinates."""
    return ops.attach_locations(read_table(spark, tables, "recorder_samples"), read_locations(spark, tables))


def backfill_status(spark: SparkSession, tables: str) -> DataFrame:
    """The crash and dip detector over uploaded flight-recorder samples, per drone-minute."""
    readings = series.with_window(ops.recorder_readings(attach_locations(spark, tables)))
    return status_of(readings).select(*STATUS)


def publish_telemetry(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Encode located recorder samples as telemetry messages, write them, and read them back."""
    target = target or f"{run_dir(spark, 'publish_telemetry')}/messages"
    ops.encode_telemetry(attach_locations(spark, tables)).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("key", "value")
