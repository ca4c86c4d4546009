"""Jobs over the crash-alert topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft.operators import alerts as ops
from aloft.plans import telemetry
from aloft.sources.tables import read_table


def read_crash_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded crash alerts with partition and offset; undecodable messages give no row."""
    return ops.decode_alerts(read_table(spark, tables, "alert_log"))


def offset_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """First offset, one past the last offset and message count per alert-topic partition."""
    return ops.offset_bounds(read_table(spark, tables, "alert_log"))


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each operator portal is behind on each alert-topic partition."""
    return ops.consumer_lag(read_table(spark, tables, "alert_commits"), offset_bounds(spark, tables))


def next_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """For each operator portal, the oldest crash alert it has not handled yet."""
    return alert_queue(spark, tables, 1).drop("rank")


def alert_queue(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """For each operator portal, the ``n`` oldest crash alerts it has not handled yet, in their order."""
    log = read_table(spark, tables, "alert_log")
    positions = ops.group_positions(read_table(spark, tables, "alert_commits"), log)
    return ops.next_alerts(ops.decode_alerts(log), positions, n)


def missed_crash_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Crash alerts that the telemetry calls for and the alert topic never told operators, ready to be sent again."""
    return ops.missed_alerts(telemetry.crash_alerts(spark, tables), read_crash_alerts(spark, tables))
