"""Decode telemetry messages into typed readings, and quarantine the rest.

A message is accepted when its value is a JSON object whose ``device_id`` is an
integer (or a string holding one), and whose ``TimeStamp`` and
``barometric_reading`` are finite numbers. Every other message is rejected with
the first rule it fails, in this order: malformed, bad_device_id, bad_time,
bad_reading. Parsing uses one declared schema and runs once per message; unknown
keys (including large diagnostic blobs) are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft import schemas
from aloft.functions.columns import epoch_to_timestamp, finite_or_null, integer_id, is_finite, with_json_object

READING_COLUMNS = ["partition", "offset", "arrival_time", "device_id", "epoch_s", "event_time", "latitude",
                   "longitude", "barometric_reading", "gyrometer_x", "gyrometer_y", "wind_speed"]
REJECT_COLUMNS = ["partition", "offset", "arrival_time", "reason", "value"]
CONTENT_COLUMNS = ["device_id", "epoch_s", "barometric_reading", "latitude", "longitude", "gyrometer_x",
                   "gyrometer_y", "wind_speed"]


def parse_telemetry(messages: DataFrame) -> DataFrame:
    """Parse every message once and attach its typed fields and its reject reason (null when accepted)."""
    parsed = with_json_object(messages.select("partition", "offset", F.col("timestamp").alias("arrival_time"), "value"),
                              schemas.TELEMETRY_JSON, "j")
    dev = integer_id(F.col("j.device_id"))
    ts = F.col("j.TimeStamp")
    baro = F.col("j.barometric_reading")
    reason = (F.when(F.col("j").isNull(), F.lit("malformed"))
              .when(dev.isNull(), F.lit("bad_device_id"))
              .when(~is_finite(ts), F.lit("bad_time"))
              .when(~is_finite(baro), F.lit("bad_reading")))
    return parsed.select(
        "partition", "offset", "arrival_time", "value",
        reason.alias("reason"),
        dev.alias("device_id"),
        ts.alias("epoch_s"),
        finite_or_null(F.col("j.latitude")).alias("latitude"),
        finite_or_null(F.col("j.longitude")).alias("longitude"),
        baro.alias("barometric_reading"),
        finite_or_null(F.col("j.gyrometer_x")).alias("gyrometer_x"),
        finite_or_null(F.col("j.gyrometer_y")).alias("gyrometer_y"),
        finite_or_null(F.col("j.wind_speed")).alias("wind_speed"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted readings of a parsed message frame, one per accepted message."""
    return (parsed.filter(F.col("reason").isNull())
            .withColumn("event_time", epoch_to_timestamp(F.col("epoch_s")))
            .select(*READING_COLUMNS))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages with the first rule each fails; the value is kept unchanged."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """One typed reading per accepted telemetry message (copies of a message give one row each)."""
    return accepted(parse_telemetry(messages))


def telemetry_rejects(messages: DataFrame) -> DataFrame:
    """Every message that ``decode_telemetry`` does not accept, with its reason."""
    return rejected(parse_telemetry(messages))


def dedup_telemetry(readings: DataFrame) -> DataFrame:
    """Remove producer retries: one row per distinct reading content.

    Copies share device, device time and every sensor value (nulls equal). The
    kept row is the copy with the earliest (arrival_time, partition, offset), and
    ``n_copies`` counts the group. Grouping keeps a running minimum and count per
    content, combined before the shuffle, so a very large group of copies never
    has to sit in one place.
    """
    first = F.min(F.struct("arrival_time", "partition", "offset", "event_time")).alias("first")
    grouped = readings.groupBy(*CONTENT_COLUMNS).agg(first, F.count(F.lit(1)).cast("int").alias("n_copies"))
    return grouped.select(
        F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
        F.col("first.arrival_time").alias("arrival_time"), "device_id", "epoch_s",
        F.col("first.event_time").alias("event_time"), "latitude", "longitude", "barometric_reading",
        "gyrometer_x", "gyrometer_y", "wind_speed", "n_copies")
