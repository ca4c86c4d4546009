"""Positions within a key without gathering the key in one task.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so one drone sending a third of all readings would make one task sort a
third of the data. Instead each key is split into ordered sub-buckets (for
example one second of device time): rows are numbered within a sub-bucket, and
the row count of all earlier sub-buckets of the same key is added. The counts are
a small per-sub-bucket table, and only it is windowed per key.

The sub-bucket expression must be non-decreasing in the sort order, so that
sub-buckets are contiguous runs of that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def positioned(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
               pos: str = "pos", extra_bucket_aggs: Sequence[Column] = (),
               keep: StorageLevel | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add a 0-based position ``pos`` within ``keys`` in ``order``.

    Returns ``(rows, buckets, ranked)``: the rows with ``pos`` and the bucket column,
    the per-(key, bucket) table with ``_count``, ``_before`` and any extra
    aggregates, and the numbered rows that ``keep`` persists, for the caller to
    release. The first two stay partitioned by (key, bucket): joining more per-bucket
    facts on those columns does not move the rows again.

    With ``keep``, the numbered rows are persisted at that storage level, so a
    plan that reads them in several branches decodes and shuffles its input
    once. Lost blocks are recomputed from lineage, which is deterministic here.
    """
    keys = list(keys)
    with_bucket = df.withColumn(BUCKET, bucket)
    by_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    ranked = with_bucket.withColumn("_rn", F.row_number().over(by_bucket))
    if keep is not None:
        ranked = ranked.persist(keep)
    # max(_rn) keeps the numbered rows as the source of the bucket table, so the
    # plan shuffles the input once and every later branch reuses that exchange.
    buckets = ranked.groupBy(*keys, BUCKET).agg(F.max("_rn").alias("_count"), *extra_bucket_aggs)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).cast("long"))
    rows = (ranked.join(buckets.select(*keys, BUCKET, "_before"), [*keys, BUCKET])
            .withColumn(pos, (F.col("_before") + F.col("_rn") - 1).cast("long"))
            .drop("_rn", "_before"))
    return rows, buckets, ranked


def explode_range(df: DataFrame, count: Column, name: str, chunk: int = 4096, spread_keys: Sequence[str] = (),
                  partitions: int | None = None) -> DataFrame:
    """One row per index ``0 .. count - 1`` of each input row, as column ``name``.

    Indexes are made in chunks of ``chunk``; with ``spread_keys`` the chunk rows
    are redistributed before the second step, so a row with a very large count
    is expanded by many tasks instead of one.
    """
    n_chunks = F.when(count > 0, F.floor((count - 1) / F.lit(chunk)) + 1).otherwise(F.lit(0)).cast("int")
    chunks = (df.withColumn("_n", count.cast("long"))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
              .filter(n_chunks > 0))
    if spread_keys:
        cols = [F.col(k) for k in spread_keys] + [F.col("_chunk")]
        chunks = chunks.repartition(partitions, *cols) if partitions else chunks.repartition(*cols)
    lo = F.col("_chunk").cast("long") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("_n")) - 1
    return (chunks.withColumn(name, F.explode(F.sequence(lo, hi)))
            .drop("_n", "_chunk"))
