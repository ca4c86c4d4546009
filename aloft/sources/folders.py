"""Folders of stored tables: what is there, opened by name, and tables that are replaced in one step."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _located(spark: SparkSession, path: str):
    """The file system of ``path``, and the path as that system takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _located(spark, path)
    return files.exists(folder)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none if there is no such folder."""
    files, folder = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def read_partitions(spark: SparkSession, path: str, schema: StructType, by: list[str], wanted: Iterable[tuple]) -> DataFrame:
    """The rows of the ``wanted`` partitions of the table at ``path``; no other folder is listed.

    Each of ``wanted`` has a value for every column in ``by``, the first columns that the table is
    partitioned by. Partitions that the table does not hold have no rows.
    """
    names = ["/".join(f"{column}={NO_VALUE if value is None else value}" for column, value in zip(by, values)) for values in wanted]
    folders = [f"{path}/{name}" for name in names if path_exists(spark, f"{path}/{name}")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(schema.names)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` holds.

    The rebalance hint lets adaptive execution group rows by partition value
    into right-sized tasks (small ones merged, large ones split), so a batch
    writes a few files per partition instead of one per task and value.
    """
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    files, folder = _located(spark, path)
    files.delete(folder, True)


class VersionedTable:
    """A Parquet table that is replaced as a whole and can be read at any moment.

    Every version has a folder of its own below ``path``. Once it is complete, an empty file in
    ``_versions`` names it with its number and with the time it is ``as_of``; the highest number is the
    table. A writer that is stopped at any step therefore leaves the table as it was. One writer at a
    time is assumed. A writer removes the versions that it wrote itself, but for the last two,
    which readers may still have open.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._own: list[str] = []

    def version(self) -> tuple[int, int, str] | None:
        """Number, time and folder of the current version; none before the first."""
        names = (name.split("_") for name in subfolders(self.spark, f"{self.path}/_versions"))
        return max(((int(number), int(as_of), folder) for number, as_of, folder in names), default=None)

    def read(self) -> DataFrame:
        """The current version. A folder or file without versions is read as it is."""
        version = self.version()
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(f"{self.path}/{version[2]}" if version else self.path)

    def replace(self, rows: DataFrame, as_of: int | None = None) -> bool:
        """Make ``rows`` the table, unless there are none or the table is of a later time. Says whether it did."""
        number, now, _ = self.version() or (0, as_of or 0, "")
        if as_of is not None and as_of < now:
            return False
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/{folder}")
        if self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}").isEmpty():
            remove(self.spark, f"{self.path}/{folder}")
            return False
        self._name(f"{number + 1}_{now if as_of is None else as_of}_{folder}")
        self._own.append(folder)
        while len(self._own) > 2:
            remove(self.spark, f"{self.path}/{self._own.pop(0)}")
        return True

    def _name(self, version: str) -> None:
        """Switch to a complete version, by a file that is created in one step."""
        files, marker = _located(self.spark, f"{self.path}/_versions/{version}")
        files.create(marker, False).close()
