"""DuckDB statements of what some jobs compute, kept beside the jobs as tests.

Each statement runs over the stored tables registered as views under their
names. They restate a job row by row, with a different formulation from the
Spark plan, so agreement is a real check.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Statements over the accepted readings of the telemetry topic.
ON_READINGS = ["device_series", "decode_telemetry", "dedup_telemetry", "late_readings", "device_sampling_rate", "approx_top_talkers",
               "device_last_seen", "device_position", "detect_crashes", "dip_candidates", "sensor_summary", "top_talkers",
               "approx_active_devices", "flight_sessions", "low_reading_blocks", "contact_losses"]
# Statements over the detector's steps.
ON_STEPS = ["locate_trough", "midpoint_density", "trough_context", "dip_template", "clip_template",
            "resample_template", "template_rmse"]
# Statements over the drone-minute status.
ON_STATUS = ["fleet_counts_by_window", "crash_onsets", "malfunction_episodes", "threshold_sweep",
             "malfunctioning_devices", "crashed_devices", "crash_alerts", "detect_malfunctions", "crash_hotspots",
             "detector_report_agreement", "latest_status", "status_changes", "merge_device_status",
             "status_history", "detector_precision_by_category", "crash_recovery_times",
             "tune_error_threshold"]
# Statements over the stored tables alone.
ON_TABLES = ["archive_readings", "read_status_snapshot", "incident_category_counts", "attach_locations", "message_counts", "offset_bounds", "consumer_lag", "map_layers", "fleet_counts", "read_locations",
             "read_crash_alerts", "compact_archive"]


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def _after(ctes: str, body: str) -> str:
    """``WITH ctes`` followed by ``body``, merging the body's own WITH list into one."""
    lines = body.split("\n")
    head = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if rest.upper().startswith("WITH "):
        rest = ",\n" + rest[5:]
    else:
        rest = "\n" + rest
    return "\n".join(head) + "\nWITH " + ctes + rest + "\n"


def _steps_over(source_ctes: str, final: str, source: str = "readings") -> str:
    """The detector steps over the readings named ``source``, then the statement ``final``."""
    steps = _read("detector_steps").replace("FROM readings", f"FROM {source}")
    return "WITH " + source_ctes + ",\n" + steps + "\n" + _read(final) + "\n"


def device_status() -> str:
    """Status per drone-minute: position, size, lowest reading, template error and flags."""
    return _steps_over(_read("accepted_readings"), "device_status")


def _status_over(source_ctes: str, source: str) -> str:
    """The status statement applied to the readings named ``source``, defined by ``source_ctes``."""
    return _steps_over(source_ctes, "device_status", source)


def statement(name: str) -> str:
    """The DuckDB statement of job ``name``."""
    if name == "device_status":
        return device_status()
    if name == "backfill_status":
        return _status_over(_read("recorder_readings"), "readings")
    if name == "on_time_status":
        return _status_over(_read("accepted_readings") + ",\n" + _read("on_time_readings"), "on_time")
    if name == "sliding_malfunctions":
        return _status_over(_read("accepted_readings") + ",\n" + _read("sliding_readings"), "sliding")
    if name in ON_READINGS:
        return "WITH " + _read("accepted_readings") + "\n" + _read(name) + "\n"
    if name == "rescore_archive":
        rows = _read("archive_rows")
        status = _steps_over(rows + ",\n" + _read("archive_series_readings"), "device_status")
        return "WITH " + rows + ",\nstatus AS (\n" + status + ")\n" + _read("rescore_archive") + "\n"
    if name == "malfunction_context":
        return _steps_over(_read("accepted_readings"), "malfunction_context")
    if name == "merge_backfill_readings":
        recorder = "WITH " + _read("recorder_readings") + "\nSELECT * FROM readings"
        return ("WITH landed AS (\n" + statement("land_readings") + "), recorder AS (\n" + recorder + "\n)\n"
                + _read("merge_backfill_readings") + "\n")
    if name == "late_window_revisions":
        status = _status_over(_read("accepted_readings"), "readings")
        on_time = _status_over(_read("accepted_readings") + ",\n" + _read("on_time_readings"), "on_time")
        return ("WITH status AS (\n" + status + "), on_time_status AS (\n" + on_time + ")\n"
                + _read("late_window_revisions") + "\n")
    if name == "monitor_fleet":
        body = _status_over(_read("accepted_readings") + ",\n" + _read("monitor_fleet_readings"), "by_arrival")
        return ("SELECT window_start AS batch_start, * EXCLUDE (window_start) FROM (\n" + body + ")\n")
    if name in ("next_alerts", "alert_queue"):
        return _after("alerts AS (\n" + _read("read_crash_alerts") + "\n)", _read(name))
    if name == "missed_crash_alerts":
        return _after("status AS (\n" + device_status() + "), alerts AS (\n" + _read("read_crash_alerts") + "\n)", _read(name))
    if name == "drone_service_record":
        return _after("status AS (\n" + device_status() + "), recorded AS (\n" + statement("backfill_status") + ")", _read(name))
    if name == "land_readings":
        return ("SELECT * EXCLUDE (n_copies), CAST(event_time AS DATE) AS event_date, "
                "CAST(hour(event_time) AS INTEGER) AS event_hour FROM (\n" + statement("dedup_telemetry") + ")\n")
    if name == "resume_alerts":
        return statement("read_crash_alerts")
    if name == "telemetry_rejects":
        return _read("telemetry_rejects") + "\n"
    if name == "reject_summary":
        return "WITH rejects AS (\n" + _read("telemetry_rejects") + "\n)\n" + _read("reject_summary") + "\n"
    if name in ON_STEPS:
        return _steps_over(_read("accepted_readings"), name)
    if name in ON_STATUS:
        return _after("status AS (\n" + device_status() + ")", _read(name))
    if name in ON_TABLES:
        return _read(name) + "\n"
    raise KeyError(name)


def names() -> list[str]:
    return ["device_status", "backfill_status", "on_time_status", "sliding_malfunctions", "telemetry_rejects",
            "reject_summary", "late_window_revisions", "monitor_fleet", "next_alerts", "alert_queue", "land_readings",
            "resume_alerts", "malfunction_context", "merge_backfill_readings", "rescore_archive",
            "missed_crash_alerts", "drone_service_record",
            *ON_STEPS, *ON_READINGS, *ON_STATUS, *ON_TABLES]
