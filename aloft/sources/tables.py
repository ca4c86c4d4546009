"""Read the fleet's stored tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aloft import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``root`` as Parquet with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files, a stand-in for its topic.

    A production deployment reads the topic itself with
    ``aloft.sources.topic.read_topic_stream``; both give the same columns.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern matches a table stored as one file as well as a folder of part files.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")
