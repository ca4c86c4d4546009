"""Jobs over the archive of flagged traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.functions.columns import is_finite
from aloft.operators import archive as ops
from aloft.operators import learn
from aloft.operators.detector import Detector
from aloft.plans import telemetry
from aloft.session import run_dir
from aloft.sources.tables import read_table

SERIES = ["series_id", "device_id", "window_start"]


def _pairs(spark: SparkSession, tables: str) -> DataFrame:
    return ops.archive_readings(read_table(spark, tables, "trace_archive"))


def archive_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Archived traces as one time-ordered row per archived barometer reading."""
    return _pairs(spark, tables).select("device_id", "window_start", "i", "epoch_s", "barometric_reading")


def archive_detector(spark: SparkSession, tables: str) -> tuple[Detector, DataFrame]:
    pairs = _pairs(spark, tables)
    usable = pairs.filter(is_finite(F.col("barometric_reading")))
    flags = pairs.select(*SERIES, "was_malfunctioning").distinct()
    return Detector(usable, SERIES), flags


def rescore_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The current detector re-run over every distinct archived trace, beside its archived flag."""
    det, flags = archive_detector(spark, tables)
    status = det.status().select(*SERIES, "n_readings", "min_reading", "rmse", "malfunctioning", "crashed")
    return (flags.join(status, SERIES, "left")
            .select("device_id", "window_start", "n_readings", "min_reading", "rmse", "malfunctioning",
                    "crashed", "was_malfunctioning"))


def learn_dip_shapes(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Typical dip shapes: k-means centroids of the archived trough contexts, as drop per second of offset."""
    det, _ = archive_detector(spark, tables)
    vectors, offsets = learn.dip_shape_vectors(det.context(), SERIES)
    return learn.learn_shapes(vectors, offsets, k=k)


def archived_malfunctions(spark: SparkSession, tables: str) -> DataFrame:
    """The readings of every distinct archived trace that was flagged as a malfunction."""
    return _pairs(spark, tables).filter("was_malfunctioning").filter(is_finite(F.col("barometric_reading")) & is_finite(F.col("epoch_s")))


def detect_learned_malfunctions(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Learn from the archive what malfunctions look like, store those events, and look for them in live telemetry.

    The fixed dip template plays no part, so malfunctions at any height are found.
    """
    target = target or f"{run_dir(spark, 'learned_events')}/events"
    learn.learn_events(learn.trough_shapes(archived_malfunctions(spark, tables), SERIES)).write.parquet(target)
    live = telemetry.readings(spark, tables)
    found = learn.match_events(learn.trough_shapes(live, telemetry.KEYS), spark.read.parquet(target)).select(*telemetry.KEYS, "event")
    return live.select(*telemetry.KEYS).distinct().join(found, telemetry.KEYS, "left").select(
        *telemetry.KEYS, "event", F.col("event").isNotNull().alias("malfunctioning"))


def compact_archive(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Rewrite the trace archive as few large files per day, each distinct trace once, and read it back.

    The rewritten archive goes to a new folder and the old one stays as it is, so a run that
    stops midway loses no trace.
    """
    target = target or f"{run_dir(spark, 'compact_archive')}/archive"
    traces = ops.dated_traces(read_table(spark, tables, "trace_archive"))
    traces.hint("rebalance", "trace_date").write.partitionBy("trace_date").parquet(target)
    return spark.read.schema(traces.schema).parquet(target)
