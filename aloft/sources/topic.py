"""Topics: the telemetry and alert topics as message DataFrames.

Both return ``partition, offset, timestamp, key, value`` with ``key`` and ``value``
as text, whether the source is a message broker or stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_messages(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` on ``brokers`` (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _as_messages(reader.load())


def read_topic(spark: SparkSession, brokers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Read everything currently in ``topic`` as a batch (needs the Kafka connector)."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _as_messages(reader.load())


def publish_to_topic(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write key/value messages to a topic from the executors (needs the Kafka connector)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", brokers)
     .option("topic", topic).save())
