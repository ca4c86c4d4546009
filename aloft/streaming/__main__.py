"""Start a streaming job from the command line, for example with spark-submit.

    spark-submit -m aloft.streaming monitor --brokers host:9092 --topic telemetry \\
        --out s3://bucket/fleet --checkpoint s3://bucket/fleet/_checkpoint

``--brokers``/``--topic`` read the topic from a broker (the Kafka connector must
be on the classpath); ``--tables`` reads the stored topic files of that folder
instead. The job runs until stopped, or once over what is available with
``--once``.

``monitor`` can also hand each batch's crash alerts to a topic (``--alerts-to
topic:NAME``, on the same brokers) and each new status table to a database
(``--status-to jdbc:URL --status-name TABLE``). A folder in their place takes the same rows.
"""

from __future__ import annotations

import argparse

from aloft.session import cluster_session
from aloft.sources import status_table
from aloft.sources.tables import stream_table
from aloft.sources.topic import publish_to_topic, read_topic_stream
from aloft.streaming import jobs


def _source(spark, args, table):
    if args.brokers:
        return read_topic_stream(spark, args.brokers, args.topic, max_offsets_per_trigger=args.max_per_trigger)
    return stream_table(spark, args.tables, table)


def _alert_sink(args):
    """What takes each batch's alert messages: a topic or a folder."""
    if not args.alerts_to:
        return None
    if args.alerts_to.startswith("topic:"):
        return lambda alerts: publish_to_topic(alerts, args.brokers, args.alerts_to.removeprefix("topic:"))
    return lambda alerts: alerts.write.mode("append").parquet(args.alerts_to)


def _status_sink(spark, args):
    """What takes each new status table: a database or a versioned folder."""
    if not args.status_to:
        return None
    if args.status_to.startswith("jdbc:"):
        return lambda status: status_table.replace_status_jdbc(status, args.status_to, args.status_name, {})
    table = status_table.status_parquet(spark, args.status_to)
    return lambda status: table.replace(status_table.as_stored(status))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aloft.streaming", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["monitor", "windowed", "land", "last-seen", "resume-alerts", "message-counts"])
    parser.add_argument("--brokers")
    parser.add_argument("--topic")
    parser.add_argument("--tables", help="folder of stored topic files, instead of a broker")
    parser.add_argument("--out", help="output folder (shared storage); message-counts needs none")
    parser.add_argument("--alerts-to", help="monitor: topic:NAME or a folder that also takes the crash alerts")
    parser.add_argument("--status-to", help="monitor: jdbc:URL or a folder that also takes the status table")
    parser.add_argument("--status-name", default="devices", help="name of the status table in the database")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--clock", choices=["arrival", "event"], default="arrival")
    parser.add_argument("--max-per-trigger", type=int, default=None)
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    if not args.brokers and not args.tables:
        parser.error("give --brokers and --topic, or --tables")
    if not args.out and args.job != "message-counts":
        parser.error("give --out")
    if (args.alerts_to or "").startswith("topic:") and not args.brokers:
        parser.error("a topic for alerts needs --brokers")

    spark = cluster_session("aloft-" + args.job)
    trigger = {"availableNow": True} if args.once else None
    if args.job == "monitor":
        q = jobs.monitor_fleet(_source(spark, args, "telemetry_log"), args.out, args.checkpoint,
                               trigger=trigger, clock=args.clock, alert_sink=_alert_sink(args), status_sink=_status_sink(spark, args))
    elif args.job == "message-counts":
        q = jobs.count_batches(_source(spark, args, "telemetry_log"), checkpoint=args.checkpoint, trigger=trigger)
    elif args.job == "windowed":
        q = jobs.windowed_status(_source(spark, args, "telemetry_log"), args.out, args.checkpoint, trigger=trigger)
    elif args.job == "land":
        q = jobs.land_readings(_source(spark, args, "telemetry_log"), f"{args.out}/readings",
                               f"{args.out}/quarantine", args.checkpoint, trigger=trigger)
    elif args.job == "last-seen":
        q = jobs.device_last_seen(_source(spark, args, "telemetry_log"), args.out, args.checkpoint, trigger=trigger)
    else:
        q = jobs.resume_alerts(_source(spark, args, "alert_log"), args.out, args.checkpoint,
                               trigger=trigger or {"availableNow": True})
    q.awaitTermination()


if __name__ == "__main__":
    main()
