"""Fleet views over the status table: map layers, totals, latest minute and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT = ["device_id", "latitude", "longitude", "malfunctioning", "crashed"]


def map_layers(snapshot: DataFrame) -> DataFrame:
    """Three overlapping point layers: every row in 'all', flagged rows also in their own layer."""
    layers = F.array_compact(F.array(
        F.lit("all"),
        F.when(F.col("malfunctioning"), F.lit("malfunctioning")),
        F.when(F.col("crashed"), F.lit("crashed")),
    ))
    return snapshot.select(F.explode(layers).alias("layer"), "device_id", "latitude", "longitude")


def fleet_counts(snapshot: DataFrame) -> DataFrame:
    """Rows, malfunctioning rows and crashed rows of the status table (one row, also when empty)."""
    return snapshot.agg(F.count(F.lit(1)).alias("n_all"), F.count_if("malfunctioning").alias("n_malfunctioning"),
                        F.count_if("crashed").alias("n_crashed"))


def latest_status(status: DataFrame, time_key: str = "window_start") -> DataFrame:
    """The drones of the latest minute present, as the dashboard reads them.

    The latest minute is a one-row aggregate; the semi-join against it keeps the
    rows where they are.
    """
    latest = status.agg(F.max(time_key).alias("_latest"))
    return (status.join(F.broadcast(latest), status[time_key] == F.col("_latest"), "left_semi")
            .select(*SNAPSHOT))


def latest_per_device(status: DataFrame) -> DataFrame:
    """Each drone's row with the greatest window_start."""
    last = F.max(F.struct("window_start", "latitude", "longitude", "malfunctioning", "crashed")).alias("_last")
    return (status.groupBy("device_id").agg(last)
            .select("device_id", *[F.col(f"_last.{c}").alias(c)
                                   for c in ["window_start", "latitude", "longitude", "malfunctioning", "crashed"]]))


def merge_status(existing: DataFrame, status: DataFrame) -> DataFrame:
    """Upsert each drone's latest status into an existing status table.

    Drones in ``status`` get exactly one row (their latest minute); drones found
    only in ``existing`` keep their rows with exact copies collapsed. Merging the
    result with the same ``status`` again gives the same table.
    """
    cols = ["device_id", "window_start", "latitude", "longitude", "malfunctioning", "crashed"]
    if "window_start" not in existing.columns:
        existing = existing.withColumn("window_start", F.lit(None).cast("long"))
    new = latest_per_device(status).select(*cols)
    kept = existing.select(*cols).join(new.select("device_id"), "device_id", "left_anti").distinct()
    return new.unionByName(kept)


def service_record(minutes: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per drone: its minutes, malfunctioning and crashed minutes, last fault and operator reports.

    ``minutes`` has device_id, window_start and both flags. A minute found several times counts
    once, with a flag set if any copy has it. A row without a window_start adds the drone but no minute.
    """
    flag = {name: F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in ("malfunctioning", "crashed")}
    once = minutes.filter("window_start IS NOT NULL").groupBy("device_id", "window_start").agg(*flag.values())
    flown = once.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.count_if("malfunctioning").alias("n_malfunctioning"),
        F.count_if("crashed").alias("n_crashed"),
        F.max(F.when(F.col("malfunctioning") | F.col("crashed"), F.col("window_start"))).alias("last_fault"))
    reported = reports.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("label") == 1).alias("n_confirmed"),
        F.count_if(F.col("label") == 0).alias("n_refuted"))
    undated = minutes.filter("window_start IS NULL").select("device_id").distinct()
    counts = ["n_minutes", "n_malfunctioning", "n_crashed", "n_reports", "n_confirmed", "n_refuted"]
    return (flown.join(reported, "device_id", "full").join(undated, "device_id", "full").fillna(0, counts)
            .select("device_id", *counts[:3], "last_fault", *counts[3:]))
