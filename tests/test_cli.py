"""The streaming command line runs jobs once over stored topic files."""

import os

from aloft.plans import alerts
from aloft.sources.folders import VersionedTable
from aloft.streaming.__main__ import main


def test_resume_alerts_from_the_command_line(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    main(["resume-alerts", "--tables", sf001, "--out", out, "--checkpoint", ck, "--once"])
    got = sorted(map(tuple, spark.read.parquet(out).select(
        "partition", "offset", "alert_time", "device_id", "latitude", "longitude").collect()), key=repr)
    assert got == sorted(map(tuple, alerts.read_crash_alerts(spark, sf001).collect()), key=repr)
    assert os.path.isdir(ck)


def test_monitor_hands_alerts_and_status_to_further_sinks(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    main(["monitor", "--tables", sf001, "--out", out, "--checkpoint", str(tmp_path / "ck"), "--once",
          "--alerts-to", str(tmp_path / "alerts"), "--status-to", str(tmp_path / "status")])
    own = spark.read.parquet(f"{out}/alerts").select("key", "value").collect()
    assert own and sorted(own) == sorted(spark.read.parquet(str(tmp_path / "alerts")).select("key", "value").collect())
    given, kept = (VersionedTable(spark, path).read().collect() for path in (str(tmp_path / "status"), f"{out}/fleet_status"))
    assert kept and sorted(given) == sorted(kept)


def test_message_counts_from_the_command_line(spark, sf001, tmp_path, capsys):
    main(["message-counts", "--tables", sf001, "--checkpoint", str(tmp_path / "ck"), "--once"])
    n = spark.read.parquet(os.path.join(sf001, "telemetry_log.parquet")).count()
    assert f"batch 0: {n} messages" in capsys.readouterr().out
