"""Streaming jobs equal their batch counterparts over the whole topic."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aloft.functions.columns import ts_window_start
from aloft.operators import decode
from aloft.operators.detector import Detector
from aloft.plans import alerts, streams, telemetry
from aloft.sources import folders
from aloft.sources.archive import read_windows, replace_windows
from aloft.sources.tables import stream_table
from aloft.streaming import jobs
from aloft.streaming.landed import LandedWindows


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_resume_alerts_equals_batch(spark, sf01, tmp_path):
    got = _rows(streams.resume_alerts(spark, sf01, str(tmp_path)))
    assert got == _rows(alerts.read_crash_alerts(spark, sf01))
    again = _rows(streams.resume_alerts(spark, sf01, str(tmp_path)))
    assert again == got


def test_land_readings_equals_dedup(spark, sf01, tmp_path):
    landed = streams.land_readings(spark, sf01, str(tmp_path))
    want = telemetry.dedup_telemetry(spark, sf01).drop("n_copies")
    assert _rows(landed.drop("event_date", "event_hour")) == _rows(want)
    assert _rows(streams.land_readings(spark, sf01, str(tmp_path)).drop("event_date", "event_hour")) == _rows(want)


def test_device_last_seen_equals_batch(spark, sf01, tmp_path):
    got = _rows(streams.device_last_seen(spark, sf01, str(tmp_path)))
    r = telemetry.decode_telemetry(spark, sf01)
    want = r.groupBy("device_id").agg(F.min("epoch_s"), F.max("epoch_s"), F.count("*"), F.max("arrival_time"))
    assert got == _rows(want)


def test_monitor_fleet_equals_batch_by_arrival_minute(spark, sf01, tmp_path):
    got = _rows(streams.monitor_fleet(spark, sf01, str(tmp_path)))
    r = telemetry.decode_telemetry(spark, sf01).withColumn("batch_start", ts_window_start(F.col("arrival_time"), 60))
    want = Detector(r, ["batch_start", "device_id"]).status()
    assert got == _rows(want)
    newest = want.agg(F.max("batch_start")).first()[0]
    table = folders.VersionedTable(spark, f"{tmp_path}/fleet_status")
    assert table.version()[1] == newest and table.read().count() == want.filter(F.col("batch_start") == newest).count()


def test_merge_backfill_is_idempotent(spark, sf01, tmp_path):
    once = streams.merge_backfill_readings(spark, sf01, str(tmp_path))
    n_live = once.filter("source = 'live'").count()
    assert n_live == telemetry.dedup_telemetry(spark, sf01).count()
    from aloft.plans.backfill import attach_locations
    from aloft.operators.backfill import recorder_readings
    rec = recorder_readings(attach_locations(spark, sf01))
    fresh = jobs.with_landing_columns(
        rec.withColumn("event_time", F.timestamp_seconds("epoch_s")).withColumn("partition", F.lit(None).cast("int"))
        .withColumn("offset", F.lit(None).cast("long")).withColumn("arrival_time", F.lit(None).cast("timestamp")),
        "recorder")
    before = once.count()
    jobs.append_new_readings(fresh, f"{tmp_path}/readings")
    assert spark.read.parquet(f"{tmp_path}/readings").count() == before


@pytest.fixture(scope="module")
def by_partition(spark, tmp_path_factory):
    """The smallest topic as a folder of files, one per topic partition, behind one that holds only rejects."""
    tables = tmp_path_factory.mktemp("tables")
    log = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "telemetry_log.parquet")).coalesce(1)
    # The first file holds a made-up message that no decoder accepts.
    bad = log.limit(1).select(F.lit(99).alias("partition"), F.lit(0).cast("long").alias("offset"), "timestamp", "key",
                              F.lit("not JSON").alias("value"))
    target = str(tables / "telemetry_log.parquet")
    bad.write.parquet(target)
    for (partition,) in sorted(log.select("partition").distinct().collect()):
        log.filter(F.col("partition") == partition).write.mode("append").parquet(target)
    return str(tables)


def by_partition_files(tables):
    return Path(tables, "telemetry_log.parquet").glob("*.parquet")


def _finish(query):
    query.awaitTermination()
    query.stop()


def _one_by_one(spark, tables):
    return stream_table(spark, tables, "telemetry_log", max_files_per_trigger=1)


def test_windowed_status_does_not_depend_on_the_order_of_partitions(spark, by_partition, tmp_path):
    _finish(jobs.windowed_status(_one_by_one(spark, by_partition), str(tmp_path), f"{tmp_path}/_checkpoint", trigger=streams.DONE))
    status = spark.read.parquet(f"{tmp_path}/status").withColumn("window_start", F.col("window_start").cast("long"))
    assert _rows(status.select(*telemetry.STATUS)) == _rows(telemetry.on_time_status(spark, by_partition))
    # Every batch brought readings of most windows, yet each window keeps two folders of few files.
    batches = [len(list(window.glob("batch_id=*"))) for window in tmp_path.glob("readings/window_start=*")]
    assert len(list(by_partition_files(by_partition))) > 3 and max(batches) == 2
    assert max(len(list(folder.glob("*.parquet"))) for folder in tmp_path.glob("readings/*/*")) <= 2


def test_a_batch_that_runs_again_lands_the_same_readings(spark, tmp_path):
    landed, rows = LandedWindows(str(tmp_path), "window_start"), [(0, 1.0), (0, 2.0), (60, 3.0)]
    fresh = [spark.createDataFrame(part, "window_start bigint, x double") for part in (rows[:1], rows[1:])]
    landed.add(fresh[0], 0)
    for _ in range(2):
        assert sorted((row.window_start, row.x) for row in LandedWindows(str(tmp_path), "window_start").add(fresh[1], 1).collect()) == rows
    assert landed.add(fresh[0].limit(0), 2).count() == 0


def test_windowed_status_equals_on_time_status(spark, sf01, tmp_path):
    assert _rows(streams.windowed_status(spark, sf01, str(tmp_path))) == _rows(telemetry.on_time_status(spark, sf01))


def test_landing_keeps_the_earliest_copy_across_batches(spark, by_partition, tmp_path):
    _finish(jobs.land_readings(_one_by_one(spark, by_partition), f"{tmp_path}/readings", f"{tmp_path}/quarantine",
                               f"{tmp_path}/_checkpoint", trigger=streams.DONE))
    want = telemetry.dedup_telemetry(spark, by_partition).drop("n_copies")
    assert _rows(spark.read.parquet(f"{tmp_path}/readings").select(*want.columns)) == _rows(want)


def test_monitor_survives_rejects_and_frees_its_cache(spark, by_partition, tmp_path):
    spark.catalog.clearCache()
    given = []
    _finish(jobs.monitor_fleet(_one_by_one(spark, by_partition), str(tmp_path), f"{tmp_path}/_checkpoint", clock="event",
                               trigger=streams.DONE, alert_sink=lambda alerts: given.append(alerts.count())))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    status = spark.read.parquet(f"{tmp_path}/status").withColumn("window_start", F.col("batch_start").cast("long"))
    assert _rows(status.select(*telemetry.STATUS)) == _rows(telemetry.device_status(spark, by_partition))
    assert len(given) > 1 and sum(given) > 0
    spark.catalog.clearCache()


def test_archives_replace_windows_and_keep_the_others(spark, tmp_path):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        rows = spark.createDataFrame([(60, 1, 0.5), (120, 2, 0.5)], "window_start bigint, device_id bigint, x double")
        assert read_windows(spark, f"{tmp_path}/a", rows.schema).count() == 0
        replace_windows(rows, rows, f"{tmp_path}/a")
        replace_windows(rows.limit(0), rows.filter("window_start = 60"), f"{tmp_path}/a")
        assert [tuple(r) for r in read_windows(spark, f"{tmp_path}/a", rows.schema).collect()] == [(120, 2, 0.5)]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_message_counts_stream_equals_batch(spark, sf01, tmp_path):
    q = jobs.message_counts(stream_table(spark, sf01, "telemetry_log"), sink="memory",
                            checkpoint=str(tmp_path / "ck"), trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(map(tuple, spark.sql("SELECT window_start, n FROM message_counts").collect()))
    assert got == sorted(map(tuple, telemetry.message_counts(spark, sf01).collect()))


def test_a_batch_opens_only_the_partitions_it_touches(spark, tmp_path):
    path, schema = f"{tmp_path}/readings", "batch_start bigint, batch_id int, x double"
    past = spark.createDataFrame([(60 * minute, 1, float(minute)) for minute in range(200)], schema)
    past.coalesce(1).write.partitionBy("batch_start", "batch_id").parquet(path)
    fresh = spark.createDataFrame([(120, 2, 0.5), (120, 2, 0.7), (60 * 500, 2, 0.9)], schema)
    touched = jobs._touched(path, fresh, ["batch_start"])
    assert [tuple(row) for row in touched.collect()] == [(120, 1, 2.0)]
    assert {file.split("/")[-3] for file in touched.inputFiles()} == {"batch_start=120"}
    assert jobs._touched(path, fresh.limit(0), ["batch_start"]).count() == 0


def test_replacing_one_window_reads_no_other(spark, tmp_path):
    rows = spark.createDataFrame([(86_400 * day + 60, 1, 0.5) for day in range(3)], "window_start bigint, device_id bigint, x double")
    replace_windows(rows, rows, f"{tmp_path}/a")
    # Whatever else lies in the archive cannot be read as Parquet any more.
    for window in (60, 2 * 86_400 + 60):
        for file in tmp_path.glob(f"a/*/window_start={window}/*.parquet"):
            file.write_bytes(b"broken")
            (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    one = rows.filter("window_start = 86460")
    replace_windows(one.withColumn("x", F.lit(0.7)), one, f"{tmp_path}/a")
    stored = folders.read_partitions(spark, f"{tmp_path}/a", rows.schema, ["date", "window_start"], [("1970-01-02", 86460)])
    assert [tuple(row) for row in stored.filter("device_id IS NOT NULL").collect()] == [(86460, 1, 0.7)]


@pytest.mark.parametrize("step", ["write", "name"])
def test_a_stopped_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch, step):
    table = folders.VersionedTable(spark, f"{tmp_path}/status")
    one, two = (spark.createDataFrame([(n,)], "device_id bigint") for n in (1, 2))
    assert table.replace(one, 60) and not table.replace(two, 30) and not table.replace(one.limit(0), 90)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        if step == "write":
            patch.setattr("pyspark.sql.readwriter.DataFrameWriter.parquet", stopped)
        else:
            patch.setattr(folders.VersionedTable, "_name", stopped)
        table.replace(two, 90)
    other = folders.VersionedTable(spark, f"{tmp_path}/status")
    assert [row.device_id for row in other.read().collect()] == [1]
    for n in range(3, 8):
        assert other.replace(spark.createDataFrame([(n,)], "device_id bigint"), 90)
        assert [row.device_id for row in table.read().collect()] == [n]
    assert len([name for name in folders.subfolders(spark, table.path) if name != "_versions"]) <= 4
