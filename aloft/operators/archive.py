"""Archived malfunction traces: unpack them into readings and score them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.functions.columns import epoch_to_timestamp, is_finite

ARCHIVE_COLUMNS = ["device_id", "barometric_reading", "latitude", "longitude", "gyrometer_x", "gyrometer_y",
                   "wind_speed", "TimeStamp", "malfunctioning", "crashed"]


def archive_readings(archive: DataFrame) -> DataFrame:
    """One time-ordered row per archived (TimeStamp, barometric_reading) pair of each distinct archive row.

    The two lists are paired by position up to the shorter one; the other lists
    are not used, since their positions need not line up. ``series_id`` names
    the distinct archive row the pair came from. Each archive row is one minute,
    so the per-row sort is bounded by that minute's readings.
    """
    distinct = archive.select(*ARCHIVE_COLUMNS).distinct()
    sid = F.sha2(F.to_json(F.struct(*ARCHIVE_COLUMNS)), 256)
    n = F.least(F.size("TimeStamp"), F.size("barometric_reading"))
    pairs = F.array_sort(F.slice(F.arrays_zip("TimeStamp", "barometric_reading"), 1, n))
    ws = (F.floor(F.array_min("TimeStamp") / 60) * 60).cast("long")
    rows = distinct.select(sid.alias("series_id"), "device_id", ws.alias("window_start"),
                           F.col("malfunctioning").alias("was_malfunctioning"),
                           F.posexplode(pairs).alias("i", "_p"))
    return rows.select("series_id", "device_id", "window_start", "was_malfunctioning",
                       F.col("i").cast("int").alias("i"), F.col("_p.TimeStamp").alias("epoch_s"),
                       F.col("_p.barometric_reading").alias("barometric_reading"))


def dated_traces(archive: DataFrame) -> DataFrame:
    """Each distinct archive row with ``trace_date``, the UTC date of its least finite time (null without one)."""
    first = F.array_min(F.filter("TimeStamp", is_finite))
    return archive.distinct().withColumn("trace_date", F.to_date(epoch_to_timestamp(first)))
