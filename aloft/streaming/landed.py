"""Readings kept between micro-batches, by the window they belong to."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.sources.folders import overwrite_partitions, read_partitions, remove, subfolders


class LandedWindows:
    """All readings of each window so far, for windows that late readings open again.

    A batch writes every window that it touches as a whole, in a folder named by the window and the
    batch. The next one to touch the window reads that folder only, so the files of a window stay few
    however many batches it took. A batch that runs again finds the folder it started from and
    writes its own anew. Folders that this run made and two later ones have replaced are removed.
    """

    def __init__(self, path: str, key: str):
        self.path, self.key = path, key
        self._own: dict[int, list[int]] = defaultdict(list)

    def add(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Land ``fresh``, and return all readings of the windows it touches. Readings without a window are not kept."""
        spark, by = fresh.sparkSession, [self.key, "batch_id"]
        fresh = fresh.filter(F.col(self.key).isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        touched = [row[0] for row in fresh.select(self.key).distinct().collect()]
        before = [(window, last) for window in touched if (last := self._last(spark, window, batch_id)) is not None]
        earlier = read_partitions(spark, self.path, fresh.schema, by, before).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(fresh.unionByName(earlier), self.path, by)
        for window in touched:
            own = self._own[window]
            own.append(batch_id)
            while len(own) > 2:
                remove(spark, f"{self.path}/{self.key}={window}/batch_id={own.pop(0)}")
        return read_partitions(spark, self.path, fresh.schema, by, [(window, batch_id) for window in touched])

    def _last(self, spark, window: int, batch_id: int) -> int | None:
        """The latest earlier batch that touched a window."""
        names = (name.removeprefix("batch_id=") for name in subfolders(spark, f"{self.path}/{self.key}={window}"))
        return max((int(name) for name in names if name.isdigit() and int(name) < batch_id), default=None)
