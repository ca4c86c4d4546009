"""Jobs checked against brute-force versions, round trips and their stated laws, at sf0.01."""

import collections
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aloft.operators import alerts as alert_ops
from aloft.operators import backfill as backfill_ops
from aloft.operators import decode, episodes
from aloft.operators import reports as report_ops
from aloft.plans import alerts, archive, backfill, fleet, telemetry


def test_next_alerts_brute_force(spark, sf01):
    log = alerts.read_crash_alerts(spark, sf01).toPandas()
    commits = spark.read.parquet(f"{sf01}/alert_commits.parquet").toPandas()
    parts = spark.read.parquet(f"{sf01}/alert_log.parquet").select("partition").distinct().toPandas()["partition"]
    want = {}
    for g in commits["group_id"].unique():
        best = None
        for p in parts:
            c = commits[(commits.group_id == g) & (commits.partition == p)]
            pos = 0 if c.empty else c.sort_values(["committed_at", "next_offset"]).iloc[-1]["next_offset"]
            pend = log[(log.partition == p) & (log.offset >= pos)]
            for r in pend.itertuples():
                k = (r.alert_time, r.partition, r.offset)
                if best is None or k < best:
                    best = k
        if best is not None:
            want[g] = best
    got = {r.group_id: (pd.Timestamp(r.alert_time), r.partition, r.offset)
           for r in alerts.next_alerts(spark, sf01).collect()}
    assert got == {g: (pd.Timestamp(a), p, o) for g, (a, p, o) in want.items()}


@pytest.mark.parametrize("n", [1, 3, 50])
def test_first_pending_alerts_of_groups_far_behind(spark, n):
    random.seed(8)
    log = [(part, offset, random.randrange(300), offset % 7, None, None) for part in range(3) for offset in range(0, 400, part + 1)]
    log += random.sample(log, 20)
    groups = [(f"g{at}", part, random.choice([0, -1, 3, 64, 127, 390, 500])) for at in range(12) for part in range(3)]
    alert_log = spark.createDataFrame(log, "partition int, offset bigint, alert_time int, device_id bigint, latitude double, longitude double")
    positions = spark.createDataFrame(groups, "group_id string, partition int, next_offset bigint")
    want = set()
    for group in {row[0] for row in groups}:
        own = {part: offset for name, part, offset in groups if name == group}
        pending = sorted((time, part, offset) for part, offset, time, *_ in log if offset >= own[part])
        want.update((group, rank, *alert) for rank, alert in enumerate(pending[:n], 1))
    found = alert_ops.next_alerts(alert_log, positions, n, offsets_per_bucket=4, fan=3)
    assert {(row.group_id, row.rank, row.alert_time, row.partition, row.offset) for row in found.collect()} == want
    assert alert_ops.next_alerts(alert_log.limit(0), positions, n).count() == 0


@pytest.mark.parametrize("n", [1, 2])
def test_groups_far_behind_are_ranked_over_few_alerts(spark, n):
    alert_log = spark.range(5000).selectExpr("0 AS partition", "id AS offset", "5000 - id AS alert_time", "id AS device_id",
                                             "0D AS latitude", "0D AS longitude")
    positions = spark.range(20).selectExpr("id AS group_id", "0 AS partition", "id AS next_offset")
    found = alert_ops.earliest_pending(alert_log, positions, n, offsets_per_bucket=100, fan=10).groupBy("group_id").count().collect()
    # At most n alerts per level: ranges of 100 and of 1000 offsets, and the whole partition.
    assert len(found) == 20 and all(row["count"] <= 3 * n for row in found)


def test_broken_lines_of_the_location_file_are_set_aside(spark, tmp_path):
    # Made-up lines: too short, too long, no number, and an unclosed quote.
    lines = ["device_id,latitude,longitude", "1,40.5,-74.0", "2,40.5", "3,40.5,-74.0,9", "4,north,-74.0", "5,,", ' 6 , 40.5 , -74 ', '7,"40.5,-74.0', "x,1,2"]
    (tmp_path / "homes.csv").write_text("\n".join(lines) + "\n")
    rows, broken = backfill_ops.read_locations_csv(spark, str(tmp_path / "homes.csv"))
    assert sorted(map(tuple, rows.collect())) == [(1, 40.5, -74.0), (5, None, None), (6, 40.5, -74.0)]
    assert sorted(row.line for row in broken.collect()) == sorted(lines[at] for at in (2, 3, 4, 7, 8))
    assert rows.count() == 3 and broken.count() == 5
    homes = backfill.load_locations(spark, str(tmp_path / "homes.csv"), str(tmp_path / "broken"))
    assert {row.device_id: row.valid for row in homes.collect()} == {1: True, 5: False, 6: True}
    assert spark.read.parquet(str(tmp_path / "broken")).count() == 5


def test_sampling_rate_brute_force(spark, sf01):
    ser = {(r.window_start, r.device_id): [x.epoch_s for x in r.readings]
           for r in telemetry.device_series(spark, sf01).collect()}
    for r in telemetry.device_sampling_rate(spark, sf01).collect():
        t = ser[(r.window_start, r.device_id)]
        assert r.n_readings == len(t) and t == sorted(t)
        assert r.span_s == pytest.approx(t[-1] - t[0])
        gaps = [b - a for a, b in zip(t, t[1:])]
        assert (r.max_gap_s is None) == (not gaps)
        if gaps:
            assert r.max_gap_s == pytest.approx(max(gaps))
        assert r.n_repeated_times == sum(1 for g in gaps if g == 0)


def test_arrival_lag_quantiles_law(spark, sf01):
    r = decode.decode_telemetry(telemetry.messages(spark, sf01))
    lags = collections.defaultdict(list)
    for x in r.select("partition", ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1e6)
                      .alias("lag")).collect():
        lags[x.partition].append(x.lag)
    for q in telemetry.arrival_lag_quantiles(spark, sf01).collect():
        v = sorted(lags[q.partition])
        assert q.n == len(v) and q.max_lag == pytest.approx(v[-1])
        for p, val in ((0.5, q.p50), (0.95, q.p95), (0.99, q.p99)):
            ranks = [i for i, x in enumerate(v, start=1) if x == val]
            assert ranks and min(abs(k - p * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_top_talkers_law(spark, sf01):
    r = decode.decode_telemetry(telemetry.messages(spark, sf01))
    counts = collections.Counter(x.device_id for x in r.select("device_id").collect())
    n = sum(counts.values())
    got = {x.device_id: x.n_readings for x in telemetry.approx_top_talkers(spark, sf01).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[d] >= 0.005 * n and abs(c - counts[d]) <= 0.001 * n for d, c in got.items())


def test_publish_telemetry_round_trip(spark, sf01):
    pub = backfill.publish_telemetry(spark, sf01)
    msgs = pub.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                      F.current_timestamp().alias("timestamp"), "key", "value")
    parsed = decode.parse_telemetry(msgs)
    assert decode.rejected(parsed).count() == 0
    cols = ["device_id", "epoch_s", "barometric_reading", "latitude", "longitude", "gyrometer_x", "gyrometer_y",
            "wind_speed"]
    back = sorted((tuple(r) for r in decode.accepted(parsed).select(*cols).collect()), key=repr)
    src = backfill.attach_locations(spark, sf01).filter(
        F.col("barometric_reading").isNotNull() & ~F.isnan("barometric_reading"))
    fin = lambda c: F.when(~F.isnan(c), F.col(c))
    want = sorted((tuple(r) for r in src.select("device_id", F.col("TimeStamp").alias("epoch_s"),
                                                "barometric_reading", "latitude", "longitude", fin("gyrometer_x"),
                                                fin("gyrometer_y"), fin("wind_speed")).collect()), key=repr)
    assert back == want


def test_publish_crash_alerts_law(spark, sf01):
    import json
    pub = fleet.publish_crash_alerts(spark, sf01).collect()
    decoded = sorted(((json.loads(r.value)["device_id"], json.loads(r.value)["latitude"],
                       json.loads(r.value)["longitude"]) for r in pub), key=repr)
    want = sorted(((r.device_id, r.latitude, r.longitude) for r in telemetry.crash_alerts(spark, sf01).collect()),
                  key=repr)
    assert decoded == want and len({r.key for r in pub}) == len(pub)


def test_archive_rewrite_is_idempotent(spark, sf01, tmp_path):
    from aloft.sources.archive import write_archive
    target = str(tmp_path / "archive")
    first = fleet.archive_malfunctions(spark, sf01, target).collect()
    rows1 = sorted(map(tuple, first), key=repr)
    det = telemetry.detector(spark, sf01)
    write_archive(det.status(), telemetry.readings(spark, sf01), target)
    rows2 = sorted(map(tuple, fleet.archive_malfunctions(spark, sf01, target).collect()), key=repr)
    assert rows1 == rows2 and len(rows1) == telemetry.malfunctioning_devices(spark, sf01).count()
    for r in first:
        assert len(r.TimeStamp) == len(r.barometric_reading) == len(r.gyrometer_x) == len(r.wind_speed)
        assert r.TimeStamp == sorted(r.TimeStamp)


def test_merge_device_status_is_idempotent(spark, sf01, tmp_path):
    target = str(tmp_path / "status")
    fleet.read_status_snapshot(spark, sf01).write.parquet(target)
    once = sorted(map(tuple, fleet.merge_device_status(spark, sf01, target).collect()), key=repr)
    twice = sorted(map(tuple, fleet.merge_device_status(spark, sf01, target).collect()), key=repr)
    assert once == twice
    latest = {r.device_id for r in telemetry.device_status(spark, sf01).select("device_id").distinct().collect()}
    per_device = collections.Counter(r[0] for r in once)
    assert all(per_device[d] == 1 for d in latest)


def test_latest_status_and_changes(spark, sf01, tmp_path):
    snap = fleet.latest_status(spark, sf01, str(tmp_path / "fs")).collect()
    st = telemetry.device_status(spark, sf01)
    w = st.agg(F.max("window_start")).first()[0]
    want = sorted((r.device_id, r.malfunctioning, r.crashed) for r in st.filter(F.col("window_start") == w).collect())
    assert sorted((r.device_id, r.malfunctioning, r.crashed) for r in snap) == want
    changes = {r.device_id: r.change for r in fleet.status_changes(spark, sf01).collect()}
    old = {r.device_id for r in fleet.read_status_snapshot(spark, sf01).collect()}
    new = {r[0] for r in want}
    assert {d for d, c in changes.items() if c == "added"} == new - old
    assert {d for d, c in changes.items() if c == "removed"} == old - new


def test_rescore_archive_flags(spark, sf01):
    rows = archive.rescore_archive(spark, sf01).collect()
    assert rows and all(not (r.malfunctioning and r.crashed) for r in rows)
    assert len(rows) == spark.read.parquet(f"{sf01}/trace_archive.parquet").distinct().count()


@pytest.mark.parametrize("slice_s", [7, 60, 3600])
def test_contact_losses_of_any_slicing(spark, slice_s):
    """Made-up readings: (drone, event second, seconds until arrival, height)."""
    sent = [(1, 0, 1, 400), (1, 30, 50, 390), (1, 40, 40, -1), (1, 40, 45, -1), (1, 200, 1, 400),  # a loss with a repeated reading
            (1, 205, 60, 400), (1, 209, 1, 400),  # late between close fresh readings
            (1, 209, 90, 400),  # a late copy of a fresh reading
            (1, 300, 10, 380), (1, 325, 10, 380),  # never in contact again; ten seconds are late
            (2, 100, 20, 400), (2, 111, 20, 400), (3, 100, 20, 400), (3, 110, 20, 400),  # never in contact, for over ten seconds or not
            (4, None, 20, 400)]
    rows = spark.createDataFrame(sent, "device_id BIGINT, at INT, lag INT, barometric_reading INT").selectExpr(
        "device_id", "double(barometric_reading) barometric_reading", "timestamp_seconds(at) event_time", "timestamp_seconds(coalesce(at, 0) + lag) arrival_time")
    found = episodes.contact_losses(rows, slice_s=slice_s).selectExpr(
        "device_id", *(f"unix_seconds({name})" for name in ("first_missed", "lost_at", "regained_at")), "n_missed", "min_reading",
        "crashed", "unix_seconds(learned_at)")
    assert sorted(map(tuple, found.collect())) == [
        (1, 30, 0, 200, 2, -1.0, True, 80), (1, 300, 209, None, 2, 380.0, False, 310), (2, 100, None, None, 2, 400.0, False, 120)]
    assert episodes.contact_losses(rows.limit(0)).count() == 0


def test_threshold_outcomes_of_equal_missing_and_crashed_errors(spark):
    errors = [(0.29, 1, False), (0.29, 0, False), (0.285, 1, False), (20.0, 0, False), (None, 1, False), (None, 0, False), (5.0, 1, True)]
    labels = spark.createDataFrame([(0, n, label) for n, (_, label, _) in enumerate(errors)], "window_start BIGINT, device_id BIGINT, label INT")
    status = spark.createDataFrame([(0, n, rmse, crashed) for n, (rmse, _, crashed) in enumerate(errors)],
                                   "window_start BIGINT, device_id BIGINT, rmse DOUBLE, crashed BOOLEAN")
    found = report_ops.threshold_outcomes(labels, status, 11.0)
    assert sorted(map(tuple, found.collect())) == [
        (0.29, 1, 2, 0, 3, True), (0.3, 2, 1, 1, 2, False), (11.0, 2, 1, 1, 2, False), (20.01, 2, 1, 2, 1, False)]
    assert list(map(tuple, report_ops.threshold_outcomes(labels.limit(0), status, 11.0).collect())) == [(11.0, 0, 0, 0, 0, True)]
