"""The Parquet archive of malfunctioning traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aloft.operators import series
from aloft.sources.folders import overwrite_partitions, path_exists, subfolders

ARCHIVE_ARRAYS = ["TimeStamp", "barometric_reading", "gyrometer_x", "gyrometer_y", "wind_speed"]


def _field(name: str):
    return lambda r: r[name]


def by_date(df: DataFrame, time_key: str = "window_start") -> DataFrame:
    """Add ``date``: the UTC date of a Unix-seconds column."""
    return df.withColumn("date", F.to_date(F.timestamp_seconds(F.col(time_key))))


def replace_windows(rows: DataFrame, windows: DataFrame, path: str, time_key: str = "window_start") -> None:
    """Replace the given ``windows`` of the table at ``path`` by ``rows``; other windows stay.

    The table is partitioned by date and window, so the folder names of the dates at hand say which of
    the windows it holds: no stored row is read. Those get a row of nulls too, which
    :func:`read_windows` leaves out, so that one that had rows and has none any more is overwritten.
    """
    spark, rows = rows.sparkSession, by_date(rows, time_key)
    # One number per window, however many drones were in it.
    wanted = by_date(windows.select(time_key).distinct(), time_key).collect()
    held = {date: set(subfolders(spark, f"{path}/date={date}")) for date in {row["date"] for row in wanted}}
    again = [(row[time_key],) for row in wanted if f"{time_key}={row[time_key]}" in held[row["date"]]]
    if again:
        emptied = by_date(spark.createDataFrame(again, f"{time_key} long"), time_key)
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    overwrite_partitions(rows, path, ["date", time_key])


def read_windows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a table written by :func:`replace_windows`; none if nothing was ever written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where("device_id IS NOT NULL").select(schema.names)


def archive_rows(status: DataFrame, readings: DataFrame, keys=("window_start", "device_id")) -> DataFrame:
    """The whole series of every malfunctioning key: five sensor lists in series order, position and flags.

    Nulls stay in place, so positions in the lists line up.
    """
    keys = list(keys)
    flagged = status.filter("malfunctioning").select(*keys, "latitude", "longitude", "malfunctioning", "crashed")
    traces = series.device_series(readings.join(flagged.select(*keys), keys, "left_semi"), keys)
    arrays = [F.transform("readings", _field(src)).alias(c)
              for c, src in zip(ARCHIVE_ARRAYS, ["epoch_s", *ARCHIVE_ARRAYS[1:]])]
    return traces.join(flagged, keys).select(*keys, "latitude", "longitude", *arrays, "malfunctioning", "crashed")


def write_archive(status: DataFrame, readings: DataFrame, path: str, keys=("window_start", "device_id")) -> None:
    """Archive the series of every malfunctioning key, replacing each window that ``status`` covers."""
    replace_windows(archive_rows(status, readings, keys), status, path, keys[0])
