"""Operators over drone-minute status: onsets, hotspots, episodes, flights and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.columns import ts_window_start


def crash_onsets(status: DataFrame, time_key: str = "window_start") -> DataFrame:
    """Crashed drone-minutes whose previous reported minute (if any) was not crashed.

    The window runs per drone over its minute rows only, whose number grows with
    the time span, not with the drone's reading rate.
    """
    w = Window.partitionBy("device_id").orderBy(time_key)
    prev = F.lag("crashed").over(w)
    return (status.withColumn("_prev", prev)
            .filter(F.col("crashed") & (F.col("_prev").isNull() | ~F.col("_prev")))
            .select(time_key, "device_id", "latitude", "longitude"))


def crash_hotspots(onsets: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Crash onsets per map cell of 1/cells_per_degree degree."""
    cell = lambda c: F.floor(F.col(c) * F.lit(cells_per_degree)).cast("long")
    return (onsets.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n_crashes"), F.countDistinct("device_id").alias("n_devices")))


def malfunction_episodes(flagged: DataFrame, width_s: int = 60) -> DataFrame:
    """Runs of consecutive flagged minutes per drone (gaps and islands)."""
    w = Window.partitionBy("device_id").orderBy("window_start")
    island = F.col("window_start") - F.row_number().over(w) * F.lit(width_s)
    return (flagged.withColumn("_island", island)
            .groupBy("device_id", "_island")
            .agg(F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
                 F.count(F.lit(1)).cast("int").alias("n_windows"), F.min("rmse").alias("min_rmse"))
            .drop("_island"))


def flight_sessions(readings: DataFrame, gap_s: float = 30.0) -> DataFrame:
    """Split each drone's readings into flights at gaps longer than ``gap_s`` seconds.

    Readings are first summarised per drone and slice of ``gap_s`` seconds
    (combined before the shuffle, so a hot drone costs one row per task and
    slice). Two readings in one slice are less than ``gap_s`` apart, so a flight
    can only break between slices: sessions are found on the slice summaries.
    """
    t = F.col("epoch_s")
    slices = (readings.groupBy("device_id", F.floor(t / F.lit(gap_s)).alias("_slice"))
              .agg(F.min(t).alias("_t0"), F.max(t).alias("_t1"), F.count(F.lit(1)).alias("_n"),
                   F.min("barometric_reading").alias("_bmin"), F.max("barometric_reading").alias("_bmax")))
    w = Window.partitionBy("device_id").orderBy("_slice")
    starts = F.coalesce(F.col("_t0") - F.lag("_t1").over(w) > F.lit(gap_s), F.lit(True))
    sess = slices.withColumn("_start", starts.cast("int"))
    sess = sess.withColumn("_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sess.groupBy("device_id", "_session")
            .agg(F.min("_t0").alias("session_start"), F.max("_t1").alias("session_end"),
                 F.sum("_n").alias("n_readings"), F.min("_bmin").alias("min_reading"),
                 F.max("_bmax").alias("max_reading"))
            .select("device_id", "session_start", "session_end", "n_readings", "min_reading", "max_reading",
                    (F.col("min_reading") < 0).alias("crashed")))


def status_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Drones added, removed or changed between an old status table and a new one.

    A drone's old state is the set of its distinct flag pairs; it is unchanged
    only when that set is exactly its new pair.
    """
    old_state = (old.select("device_id", "malfunctioning", "crashed").distinct()
                 .groupBy("device_id")
                 .agg(F.count(F.lit(1)).alias("_pairs"),
                      F.min(F.struct("malfunctioning", "crashed")).alias("_pair")))
    joined = old_state.join(new.select("device_id", "malfunctioning", "crashed"), "device_id", "full_outer")
    same = ((F.col("_pairs") == 1) & (F.col("_pair.malfunctioning") == F.col("malfunctioning"))
            & (F.col("_pair.crashed") == F.col("crashed")))
    change = (F.when(F.col("_pairs").isNull(), F.lit("added"))
              .when(F.col("malfunctioning").isNull() & F.col("crashed").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("device_id", "change", "malfunctioning", "crashed"))


def status_history(status: DataFrame, time_key: str = "window_start") -> DataFrame:
    """Drone-minutes whose flags differ from the drone's previous reported minute.

    A drone's first minute counts as a change when either flag is set. The
    window runs per drone over minute rows (bounded by the time span).
    """
    w = Window.partitionBy("device_id").orderBy(time_key)
    pm, pc = F.lag("malfunctioning").over(w), F.lag("crashed").over(w)
    withprev = status.select(time_key, "device_id", "malfunctioning", "crashed",
                             pm.alias("prev_malfunctioning"), pc.alias("prev_crashed"))
    first = F.col("prev_malfunctioning").isNull()
    changed = ((first & (F.col("malfunctioning") | F.col("crashed")))
               | (~first & ((F.col("malfunctioning") != F.col("prev_malfunctioning"))
                            | (F.col("crashed") != F.col("prev_crashed")))))
    return withprev.filter(changed)


def crash_recovery_times(status: DataFrame, time_key: str = "window_start") -> DataFrame:
    """For each crash onset, the next minute the drone reported without a crash, and the seconds until it.

    ``recovered_window`` and ``recovery_s`` are null when the drone never
    reported an uncrashed minute afterwards. Runs per drone over minute rows.
    """
    w = Window.partitionBy("device_id").orderBy(time_key)
    prev = F.lag("crashed").over(w)
    # Later minutes come first here, so the next uncrashed one is a running minimum.
    later = Window.partitionBy("device_id").orderBy(F.desc(time_key)).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.min(F.when(~F.col("crashed"), F.col(time_key))).over(later)
    marked = status.select(time_key, "device_id", "crashed", prev.alias("_prev"), nxt.alias("recovered_window"))
    onsets = marked.filter(F.col("crashed") & (F.col("_prev").isNull() | ~F.col("_prev")))
    return onsets.select(F.col(time_key).alias("onset_window"), "device_id", "recovered_window",
                         (F.col("recovered_window") - F.col(time_key)).alias("recovery_s"))


def contact_losses(readings: DataFrame, allowed_s: int = 10, slice_s: int = 60) -> DataFrame:
    """Stretches of more than ``allowed_s`` seconds from which a drone's readings came only later.

    A reading is fresh when it arrives within ``allowed_s`` seconds. A stretch lies between two
    neighbouring fresh times of the drone, or is open where none comes before or after it; then
    its outermost late reading bounds it. A late copy of a fresh reading is not a missed one.

    Readings are brought together once, by slices of ``slice_s`` seconds, and each slice is reduced to its
    outermost fresh times and its missed stretches. Only those rows are put in order per drone, so one
    that reports very often is spread over tasks.
    """
    allowed = allowed_s * 1000000
    lag = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    # Placed by slice first, everything up to the stretches of a slice is found without moving rows again.
    moments = (readings.filter(F.col("event_time").isNotNull()).withColumn("_slice", ts_window_start(F.col("event_time"), slice_s))
               .select("device_id", "_slice", "event_time", "arrival_time", "barometric_reading").repartition("device_id", "_slice")
               .groupBy("device_id", "_slice", "event_time")
               .agg(F.when(F.min(lag) < allowed, F.col("event_time")).alias("_fresh"),
                    F.min("barometric_reading").alias("_reading"), F.min("arrival_time").alias("_arrival")))
    fresh, own = F.col("_fresh"), Window.partitionBy("device_id", "_slice")
    stretches = (moments.withColumn("_last", F.max(fresh).over(own.orderBy(F.col("event_time").asc())))
                 .withColumn("_next", F.min(fresh).over(own.orderBy(F.col("event_time").desc())))
                 .groupBy("device_id", "_slice", fresh.isNull().alias("_missed"),
                          F.when(fresh.isNull(), F.col("_last")).alias("_last"), F.when(fresh.isNull(), F.col("_next")).alias("_next"))
                 .agg(F.min(fresh).alias("_least"), F.max(fresh).alias("_greatest"), F.min("event_time").alias("_from"),
                      F.max("event_time").alias("_to"), F.count(F.lit(1)).alias("_n"), F.min("_reading").alias("_reading"),
                      F.min("_arrival").alias("_arrival")))
    earlier, later = (Window.partitionBy("device_id").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
                      for order in (F.col("_slice").asc(), F.col("_slice").desc()))
    missed = (stretches.withColumn("_before", F.max("_greatest").over(earlier)).withColumn("_after", F.min("_least").over(later))
              .filter("_missed"))
    losses = (missed.groupBy("device_id", F.coalesce("_last", "_before").alias("lost_at"), F.coalesce("_next", "_after").alias("regained_at"))
              .agg(F.min("_from").alias("first_missed"), F.max("_to").alias("_last_missed"),
                   F.sum("_n").alias("n_missed"), F.min("_reading").alias("min_reading"), F.min("_arrival").alias("learned_at")))
    length = F.unix_micros(F.coalesce("regained_at", "_last_missed")) - F.unix_micros(F.coalesce("lost_at", "first_missed"))
    return losses.filter(length > allowed).select(
        "device_id", "first_missed", "lost_at", "regained_at", "n_missed", "min_reading",
        (F.col("min_reading") < 0).alias("crashed"), "learned_at")
