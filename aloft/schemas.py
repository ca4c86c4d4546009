"""Declared schemas of the stored tables and of the decoded reading."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as stored from a topic (telemetry or alerts).
MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Fields of a telemetry message value. The id is read as text so that both a JSON
# integer and a string holding one survive parsing; numbers are read as doubles.
TELEMETRY_JSON = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("barometric_reading", T.DoubleType()),
    T.StructField("TimeStamp", T.DoubleType()),
    T.StructField("gyrometer_x", T.DoubleType()),
    T.StructField("gyrometer_y", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
])

ALERT_JSON = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Sensor columns carried by every reading, in series (struct) order after the time.
SENSORS = ["barometric_reading", "gyrometer_x", "gyrometer_y", "wind_speed", "latitude", "longitude"]

READING_STRUCT = T.StructType([
    T.StructField("epoch_s", T.DoubleType()),
    T.StructField("barometric_reading", T.DoubleType()),
    T.StructField("gyrometer_x", T.DoubleType()),
    T.StructField("gyrometer_y", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RECORDER_SAMPLES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("TimeStamp", T.DoubleType()),
    T.StructField("barometric_reading", T.DoubleType()),
    T.StructField("gyrometer_x", T.DoubleType()),
    T.StructField("gyrometer_y", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
])

DEVICE_LOCATIONS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

FLEET_STATUS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("malfunctioning", T.BooleanType()),
    T.StructField("crashed", T.BooleanType()),
])

ALERT_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

_DOUBLES = T.ArrayType(T.DoubleType())
TRACE_ARCHIVE = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("barometric_reading", _DOUBLES),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gyrometer_x", _DOUBLES),
    T.StructField("gyrometer_y", _DOUBLES),
    T.StructField("wind_speed", _DOUBLES),
    T.StructField("TimeStamp", _DOUBLES),
    T.StructField("malfunctioning", T.BooleanType()),
    T.StructField("crashed", T.BooleanType()),
])

INCIDENT_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

# Declared schema of each stored table, by table name.
TABLES = {
    "telemetry_log": MESSAGE,
    "alert_log": MESSAGE,
    "recorder_samples": RECORDER_SAMPLES,
    "device_locations": DEVICE_LOCATIONS,
    "fleet_status": FLEET_STATUS,
    "alert_commits": ALERT_COMMITS,
    "trace_archive": TRACE_ARCHIVE,
    "incident_reports": INCIDENT_REPORTS,
}
