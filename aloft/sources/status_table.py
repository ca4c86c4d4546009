"""The fleet status table that the dashboard reads: read it, replace it, merge into it.

In production the table lives in a relational database and is reached over
JDBC; without a database it is a versioned Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aloft import schemas
from aloft.sources.folders import VersionedTable


def read_status_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                     num_partitions: int = 8) -> DataFrame:
    """Read the whole status table in parallel, split into ``num_partitions`` ranges of device_id.

    The id range is asked from the database first (a pushed-down aggregate), then
    each task reads one range; columns are selected by name with declared types.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(device_id) AS lo, MAX(device_id) AS hi FROM {table}) b",
                              properties=properties).first())
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = spark.read.jdbc(url, table, column="device_id", lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=num_partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FLEET_STATUS.fields])


def replace_status_jdbc(status: DataFrame, url: str, table: str, properties: dict) -> bool:
    """Replace the rows of the status table, keeping its definition and key (truncate, not drop).

    Nothing is written when ``status`` is empty. Returns whether a write happened.
    """
    if status.isEmpty():
        return False
    (status.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))
    return True


def status_parquet(spark: SparkSession, path: str) -> VersionedTable:
    """The status table stored as Parquet, with its declared schema."""
    return VersionedTable(spark, path, schemas.FLEET_STATUS)


def as_stored(status: DataFrame) -> DataFrame:
    """The columns of the status table, with their declared types."""
    return status.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FLEET_STATUS.fields])
