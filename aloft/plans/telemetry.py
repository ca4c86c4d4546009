"""Jobs over the telemetry topic: decoding, series, detector and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.functions.columns import window_start
from aloft.operators import decode, episodes, series
from aloft.operators import messages as messages_ops
from aloft.operators.detector import FIELDS, TRACE, Detector
from aloft.params import DEFAULT, DetectorParams
from aloft.sources.tables import read_table

KEYS = series.SERIES_KEYS
STATUS = ["window_start", "device_id", "latitude", "longitude", "n_readings", "min_reading", "rmse",
          "malfunctioning", "crashed"]


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "telemetry_log")


def readings(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings of the telemetry topic, with their one-minute event window."""
    return series.with_window(decode.decode_telemetry(messages(spark, tables)))


def detector(spark: SparkSession, tables: str, params: DetectorParams = DEFAULT, fields=TRACE) -> Detector:
    return Detector(readings(spark, tables), KEYS, params, fields=fields)


def status_of(readings_df: DataFrame, params: DetectorParams = DEFAULT, keys=KEYS) -> DataFrame:
    """Detector status per key of any reading frame that has the key columns."""
    return Detector(readings_df, keys, params).status()


def decode_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """One typed reading per accepted telemetry message."""
    return decode.decode_telemetry(messages(spark, tables))


def telemetry_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every telemetry message that is not accepted, with the first rule it fails."""
    return decode.telemetry_rejects(messages(spark, tables))


def dedup_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings with producer retries collapsed to their earliest copy."""
    return decode.dedup_telemetry(decode_telemetry(spark, tables))


def device_series(spark: SparkSession, tables: str) -> DataFrame:
    """Each drone's readings per one-minute window as one time-ordered array."""
    return series.device_series(readings(spark, tables))


def device_position(spark: SparkSession, tables: str) -> DataFrame:
    """Lowest latitude and lowest longitude per drone-minute, taken independently."""
    return series.device_position(readings(spark, tables))


def detect_crashes(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minutes with a barometer reading below zero."""
    return series.detect_crashes(readings(spark, tables))


def sensor_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Gyrometer means, wind extremes and missing values per drone-minute."""
    return series.sensor_summary(readings(spark, tables))


def device_sampling_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Sampling health per drone-minute: rate, largest gap and repeated times."""
    return series.device_sampling_rate(readings(spark, tables))


def dip_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minutes whose lowest reading lies in [0, 370], the only ones the dip rule scores."""
    return detector(spark, tables).candidates()


def locate_trough(spark: SparkSession, tables: str) -> DataFrame:
    """When each drone was lowest in each minute, and how many readings share that value."""
    return detector(spark, tables).trough().select(*KEYS, "trough_s", "min_reading", "n_ties")


def trough_context(spark: SparkSession, tables: str) -> DataFrame:
    """Readings within ten seconds of the trough of each single-minimum candidate."""
    return detector(spark, tables, fields=FIELDS).context()


def midpoint_density(spark: SparkSession, tables: str) -> DataFrame:
    """Readings within ten seconds of each series' middle sample."""
    return detector(spark, tables).midpoint_density()


def dip_template(spark: SparkSession, tables: str) -> DataFrame:
    """The expected dip trace for each candidate at its own sampling density."""
    return detector(spark, tables).template()


def clip_template(spark: SparkSession, tables: str) -> DataFrame:
    """Each candidate's template cut to the span observed around its trough."""
    return detector(spark, tables).clipped_template()


def resample_template(spark: SparkSession, tables: str) -> DataFrame:
    """The clipped template stretched by index to the observed context readings."""
    return detector(spark, tables).resampled().select(*KEYS, "i", "observed", "expected")


def template_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Root mean square error of each scored drone-minute against its template."""
    return detector(spark, tables).rmse()


def device_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every drone per minute with position, lowest reading, template error and both flags."""
    return detector(spark, tables).status().select(*STATUS)


def detect_malfunctions(spark: SparkSession, tables: str) -> DataFrame:
    """The malfunctioning flag of every drone-minute."""
    return device_status(spark, tables).select(*KEYS, "malfunctioning")


def malfunctioning_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minutes flagged as malfunctioning, with all status columns."""
    return device_status(spark, tables).filter("malfunctioning")


def crashed_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minutes flagged as crashed, with all status columns."""
    return series.crash_status(readings(spark, tables)).filter("crashed").select(*STATUS)


def crash_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per crashed drone per minute, repeated while it stays crashed."""
    return crashed_devices(spark, tables).select(*KEYS, "latitude", "longitude")


def fleet_counts_by_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per minute: drones reporting, malfunctioning and crashed."""
    return (device_status(spark, tables).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_devices"),
                 F.count_if("malfunctioning").alias("n_malfunctioning"),
                 F.count_if("crashed").alias("n_crashed")))


def top_talkers(spark: SparkSession, tables: str, k: int = 10, spread: int = 64) -> DataFrame:
    """The k drones with the most accepted readings in each minute.

    Ranking runs in two steps: the top k within each of ``spread`` slices of the
    fleet, then the top k of those per minute, so no task ranks a whole minute.
    """
    counts = readings(spark, tables).groupBy(*KEYS).agg(F.count(F.lit(1)).cast("int").alias("n_readings"))
    order = [F.col("n_readings").desc(), F.col("device_id").asc()]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("device_id"), F.lit(spread)))
    local = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy("window_start", "_slice").orderBy(*order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("window_start", F.col("rank").cast("int").alias("rank"),
                                                   "device_id", "n_readings")


# ---- message log ----------------------------------------------------------------

def message_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Telemetry messages per ten-second arrival window, malformed and repeated ones included."""
    return messages_ops.message_counts(messages(spark, tables))


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages per partition, arrival hour and reason, with their share of the hour."""
    msgs = messages(spark, tables)
    return messages_ops.reject_summary(msgs, decode.telemetry_rejects(msgs))


def low_reading_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Per partition, each full block of 100 messages and whether any reading in it fell below 370."""
    return messages_ops.low_reading_blocks(decode.parse_telemetry(messages(spark, tables)))


def late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted readings that arrived ten seconds or more after their minute closed."""
    return messages_ops.late_readings(decode_telemetry(spark, tables))


def arrival_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Delivery delay per partition: median, 95th and 99th percentile, maximum."""
    return messages_ops.arrival_lag_quantiles(decode_telemetry(spark, tables))


def approx_top_talkers(spark: SparkSession, tables: str) -> DataFrame:
    """Drones that sent at least one percent of all accepted readings."""
    return messages_ops.approx_top_talkers(decode_telemetry(spark, tables))


def approx_active_devices(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct drones reporting in each one-minute event window."""
    return messages_ops.active_devices(decode_telemetry(spark, tables))


# ---- status over time ---------------------------------------------------------------

def on_time_status(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minute status from the readings that arrived within ten seconds of the minute's end."""
    on_time = series.with_window(messages_ops.on_time(decode_telemetry(spark, tables)))
    return status_of(on_time).select(*STATUS)


def late_window_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Drone-minutes whose status changes when late readings are waited for."""
    full = device_status(spark, tables)
    early = on_time_status(spark, tables).select(
        *KEYS, F.col("n_readings").alias("n_on_time"),
        F.col("malfunctioning").alias("on_time_malfunctioning"), F.col("crashed").alias("on_time_crashed"))
    joined = full.join(early, KEYS, "left")
    differs = (F.col("n_on_time").isNull() | (F.col("n_on_time") != F.col("n_readings"))
               | (F.col("on_time_malfunctioning") != F.col("malfunctioning"))
               | (F.col("on_time_crashed") != F.col("crashed")))
    return joined.filter(differs).select(*KEYS, "n_on_time", F.col("n_readings").alias("n_all"),
                                         "on_time_malfunctioning", "on_time_crashed", "malfunctioning", "crashed")


def sliding_malfunctions(spark: SparkSession, tables: str, width_s: int = 60, slide_s: int = 30) -> DataFrame:
    """Drone status on one-minute windows sliding every thirty seconds; each reading is in two windows."""
    r = decode_telemetry(spark, tables)
    first = window_start(F.col("epoch_s"), slide_s)
    starts = F.array(*[first - F.lit(k * slide_s) for k in range(width_s // slide_s)])
    windows = r.withColumn("window_start", F.explode(starts))
    return status_of(windows).select(*STATUS)


def crash_onsets(spark: SparkSession, tables: str) -> DataFrame:
    """The first crashed minute of each crash episode of a drone."""
    return episodes.crash_onsets(series.crash_status(readings(spark, tables)))


def crash_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Crash episodes per map cell of one hundredth of a degree."""
    return episodes.crash_hotspots(crash_onsets(spark, tables))


def malfunction_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Consecutive malfunctioning minutes of a drone merged into episodes."""
    return episodes.malfunction_episodes(malfunctioning_devices(spark, tables))


def flight_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each drone's flights, split at gaps of more than thirty seconds."""
    return episodes.flight_sessions(decode_telemetry(spark, tables))


def contact_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of flight that each drone could only deliver later, and what happened in them."""
    return episodes.contact_losses(decode_telemetry(spark, tables))


SWEEP_THRESHOLDS = (5.0, 7.0, 9.0, 11.0, 13.0, 15.0, 20.0)


def threshold_sweep(spark: SparkSession, tables: str, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Scored drone-minutes and how many each error threshold would flag (strictly below it).

    One aggregate pass counts every threshold at once; a threshold that flags
    nothing still gets its row.
    """
    scored = detector(spark, tables).rmse()
    counts = scored.agg(F.count(F.lit(1)).alias("n_scored"),
                        *[F.count_if(F.col("rmse") < F.lit(t)).alias(f"_f{i}") for i, t in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(float(t)).alias("max_rmse"), F.col(f"_f{i}").alias("n_flagged"))
                     for i, t in enumerate(thresholds)])
    return (counts.select("n_scored", F.inline(rows))
            .select("max_rmse", "n_scored", "n_flagged"))


def status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Audit trail: each drone-minute where a drone's crashed or malfunctioning flag changed."""
    return episodes.status_history(device_status(spark, tables))


def crash_recovery_times(spark: SparkSession, tables: str) -> DataFrame:
    """Per crash episode: the next minute the drone reported without a crash, and how long that took."""
    return episodes.crash_recovery_times(series.crash_status(readings(spark, tables)))
