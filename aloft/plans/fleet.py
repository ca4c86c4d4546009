"""Jobs over the fleet status table, and the jobs that write the detector's outputs.

Writers put their output below a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``) unless given a location, and return the
written data as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft.operators import alerts as alert_ops
from aloft.operators import episodes, fleet
from aloft.operators.detector import FIELDS
from aloft.plans import telemetry
from aloft.session import run_dir
from aloft.sources import status_table
from aloft.sources.archive import archive_rows, read_windows, replace_windows
from aloft.sources.folders import VersionedTable, path_exists
from aloft.sources.tables import table_path


def read_status_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of the stored status table, addressed by name, with its declared schema."""
    return status_table.status_parquet(spark, table_path(tables, "fleet_status")).read()


def map_layers(spark: SparkSession, tables: str) -> DataFrame:
    """The fleet map's point layers: all drones, malfunctioning drones, crashed drones."""
    return fleet.map_layers(read_status_snapshot(spark, tables))


def fleet_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's totals: drones listed, malfunctioning and crashed."""
    return fleet.fleet_counts(read_status_snapshot(spark, tables))


def newest_status(spark: SparkSession, tables: str, per_drone: bool = False) -> DataFrame:
    """Status of the fleet's newest minute, or of each drone's own newest; the detector sees no other readings."""
    readings = telemetry.readings(spark, tables)
    if per_drone:
        newest = readings.groupBy("device_id").agg(F.max("window_start").alias("window_start"))
        return telemetry.status_of(readings.join(newest, telemetry.KEYS, "left_semi"))
    newest = readings.agg(F.max("window_start").alias("window_start"))
    return telemetry.status_of(readings.join(F.broadcast(newest), "window_start", "left_semi"))


def status_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Drones added, removed or changed between the stored status table and the newest minute."""
    new = newest_status(spark, tables).select(*fleet.SNAPSHOT)
    return episodes.status_changes(read_status_snapshot(spark, tables), new)


def latest_status(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Replace the status table with the drones of the latest minute, and read it back."""
    target = target or f"{run_dir(spark, 'latest_status')}/fleet_status"
    snapshot, table = newest_status(spark, tables).select(*fleet.SNAPSHOT), status_table.status_parquet(spark, target)
    table.replace(status_table.as_stored(snapshot))
    return table.read()


def merge_device_status(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Upsert each drone's latest status into the status table, keeping quiet drones.

    Without ``target`` the stored status table is first copied to a run folder,
    which then plays the deployed table. The merged rows become its next version.
    """
    table = VersionedTable(spark, target or f"{run_dir(spark, 'merge_device_status')}/fleet_status")
    if target is None:
        table.replace(read_status_snapshot(spark, tables))
    existing = table.read() if path_exists(spark, table.path) else read_status_snapshot(spark, tables).limit(0)
    table.replace(fleet.merge_status(existing, newest_status(spark, tables, per_drone=True)))
    return table.read()


def archive_malfunctions(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Archive the one-minute trace of every malfunctioning drone-minute, and read the archive back."""
    target = target or f"{run_dir(spark, 'archive_malfunctions')}/archive"
    readings = telemetry.readings(spark, tables)
    status = telemetry.status_of(readings)
    rows = archive_rows(status, readings)
    replace_windows(rows, status, target)
    return read_windows(spark, target, rows.schema)


def publish_crash_alerts(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Encode crash alerts as topic messages, write them from the executors, and read them back."""
    target = target or f"{run_dir(spark, 'publish_crash_alerts')}/alerts"
    msgs = alert_ops.encode_alerts(telemetry.crash_alerts(spark, tables))
    msgs.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("key", "value")


def malfunction_context(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Store the readings near each malfunction's trough, partitioned by date, and read them back."""
    target = target or f"{run_dir(spark, 'malfunction_context')}/context"
    det = telemetry.detector(spark, tables, fields=FIELDS)
    flagged = det.status().filter("malfunctioning").select("window_start", "device_id", "rmse")
    rows = det.context().join(flagged, ["window_start", "device_id"])
    rows = rows.select("window_start", "device_id", "i", "offset_s", "epoch_s", "barometric_reading", "gyrometer_x",
                       "gyrometer_y", "wind_speed", "rmse")
    replace_windows(rows, det.stats(), target)
    return read_windows(spark, target, rows.schema)
