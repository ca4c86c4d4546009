"""Plan shape of the flagship job, and every batch job on the odd tables."""

import os

import pytest

from aloft.plans import  telemetry


def _explain(df):
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_status_plan_is_jvm_only_and_pruned(spark, sf001):
    text = _explain(telemetry.device_status(spark, sf001))
    for python_stage in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_stage not in text
    schemas = {line.strip() for line in text.splitlines() if "ReadSchema" in line}
    assert schemas == {"ReadSchema: struct<value:string>"}
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_contact_losses_read_the_topic_once(spark, sf001):
    scans = [line for line in _explain(telemetry.contact_losses(spark, sf001)).splitlines() if "ReadSchema" in line]
    assert len(scans) == 1


def test_messages_are_checked_once(spark, sf001):
    """The check of a message's text belongs to its one reading, not to every field and filter that follows."""
    plan = telemetry.decode_telemetry(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Generate explode")
    assert "xxhash64" in below and "xxhash64" not in above and "_hash" not in above


def _computed(df):
    return df._jdf.queryExecution().withCachedData().cacheBuilder().isCachedColumnBuffersLoaded()


def test_detector_computes_its_readings_before_several_stages_read_them(spark, sf001):
    det = telemetry.detector(spark, sf001)
    det.rmse()
    assert _computed(det.readings)
KEYS = {
    "decode_telemetry": ["partition", "offset"], "telemetry_rejects": ["partition", "offset"],
    "dedup_telemetry": ["partition", "offset"], "device_series": ["window_start", "device_id"],
    "device_status": ["window_start", "device_id"], "trough_context": ["window_start", "device_id", "i"],
    "dip_template": ["window_start", "device_id", "j"], "clip_template": ["window_start", "device_id", "k"],
    "top_talkers": ["window_start", "rank"], "next_alerts": ["group_id"], "read_locations": ["device_id"],
    "flight_sessions": ["device_id", "session_start"], "low_reading_blocks": ["partition", "block"],
}
