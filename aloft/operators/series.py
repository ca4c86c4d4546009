"""Per-drone series and the summaries that need no detector.

``device_series`` gathers a drone-minute into one sorted array of structs: the
shape the archive stores and consumers expect. It is built in two steps (sorted
pieces per second of device time, then the pieces in order), so the sorting work
is spread out; the detector never needs this array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.columns import window_start
from aloft.operators.detector import FIELDS, series_order
from aloft.operators.ordinal import BUCKET
from aloft.params import DEFAULT, DetectorParams

SERIES_KEYS = ["window_start", "device_id"]


def with_window(readings: DataFrame, width_s: int = 60) -> DataFrame:
    """Add ``window_start``: the tumbling event-time window of each reading, in Unix seconds."""
    return readings.withColumn("window_start", window_start(F.col("epoch_s"), width_s))


def device_series(readings: DataFrame, keys=SERIES_KEYS, params: DetectorParams = DEFAULT) -> DataFrame:
    """keys, n_readings, min_reading, readings: the series of each key as one time-ordered array."""
    piece = (readings.withColumn(BUCKET, F.floor(F.col("epoch_s") / F.lit(float(params.split_s))))
             .groupBy(*keys, BUCKET)
             .agg(F.sort_array(F.collect_list(F.struct(*FIELDS))).alias("_piece"),
                  F.count(F.lit(1)).alias("_n"), F.min("barometric_reading").alias("_m")))
    return (piece.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(BUCKET, "_piece"))).alias("_pieces"),
                 F.sum("_n").cast("int").alias("n_readings"), F.min("_m").alias("min_reading"))
            .select(*keys, "n_readings", "min_reading",
                    F.flatten(F.transform("_pieces", lambda x: x["_piece"])).alias("readings")))


def device_position(readings: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Lowest latitude and lowest longitude per key, each on its own (combined before the shuffle)."""
    return readings.groupBy(*keys).agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))


def detect_crashes(readings: DataFrame, keys=SERIES_KEYS, params: DetectorParams = DEFAULT) -> DataFrame:
    """crashed per key: the lowest barometer reading is strictly below the crash floor."""
    return (readings.groupBy(*keys).agg(F.min("barometric_reading").alias("_m"))
            .select(*keys, (F.col("_m") < F.lit(params.crash_floor)).alias("crashed")))


def sensor_summary(readings: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Gyrometer means, largest absolute gyrometer value, highest wind and missing-value count per key."""
    gx, gy, w = F.col("gyrometer_x"), F.col("gyrometer_y"), F.col("wind_speed")
    missing = sum((c.isNull().cast("int") for c in (gx, gy, w)), F.lit(0))
    return readings.groupBy(*keys).agg(
        F.avg(gx).alias("mean_gyro_x"),
        F.avg(gy).alias("mean_gyro_y"),
        F.greatest(F.max(F.abs(gx)), F.max(F.abs(gy))).alias("max_abs_gyro"),
        F.max(w).alias("max_wind"),
        F.sum(missing).cast("int").alias("n_missing"),
    )


def device_sampling_rate(readings: DataFrame, keys=SERIES_KEYS, params: DetectorParams = DEFAULT) -> DataFrame:
    """Readings, time span, rate, largest gap and repeated times per key, in series order.

    Gaps inside a sub-bucket come from ``lag`` within it; gaps across sub-buckets
    from the last time of the previous non-empty sub-bucket. Equal times always
    share a sub-bucket, so repeats are all found inside one.
    """
    t = F.col("epoch_s")
    b = readings.withColumn(BUCKET, F.floor(t / F.lit(float(params.split_s))))
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*series_order())
    prev = F.lag(t).over(inner)
    per_bucket = (b.withColumn("_gap", t - prev)
                  .groupBy(*keys, BUCKET)
                  .agg(F.count(F.lit(1)).alias("_n"), F.min(t).alias("_t0"), F.max(t).alias("_t1"),
                       F.max("_gap").alias("_gap_in"), F.count_if(F.col("_gap") == 0).alias("_rep")))
    across = Window.partitionBy(*keys).orderBy(BUCKET)
    per_bucket = per_bucket.withColumn("_gap_across", F.col("_t0") - F.lag("_t1").over(across))
    agg = per_bucket.groupBy(*keys).agg(
        F.sum("_n").cast("int").alias("n_readings"),
        (F.max("_t1") - F.min("_t0")).alias("span_s"),
        F.greatest(F.max("_gap_in"), F.max("_gap_across")).alias("max_gap_s"),
        F.sum("_rep").cast("int").alias("n_repeated_times"),
    )
    rate = F.when(F.col("span_s") != 0, (F.col("n_readings") - 1) / F.col("span_s"))
    return agg.select(*keys, "n_readings", "span_s", rate.alias("rate_hz"), "max_gap_s", "n_repeated_times")


def crash_status(readings: DataFrame, keys=SERIES_KEYS, params: DetectorParams = DEFAULT) -> DataFrame:
    """The status of every key as far as crashes need it, from one aggregate.

    The dip rule never scores a crashed key, so for those ``rmse`` (null) and ``malfunctioning``
    (false) are what the detector gives; for others ``malfunctioning`` is null, not judged.
    """
    lows = readings.groupBy(*keys).agg(
        F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"),
        F.count(F.lit(1)).cast("int").alias("n_readings"), F.min("barometric_reading").alias("min_reading"))
    crashed = F.col("min_reading") < F.lit(params.crash_floor)
    return lows.select(*keys, "latitude", "longitude", "n_readings", "min_reading", F.lit(None).cast("double").alias("rmse"),
                       F.when(crashed, F.lit(False)).alias("malfunctioning"), crashed.alias("crashed"))
