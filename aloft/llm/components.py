"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node with a link.

    ``links`` has the columns ``a`` and ``b``; their order, repeats, self-links and nulls do
    not matter. Large-star and small-star steps take turns: each points the neighbours of a
    node to the smallest node among them, until every node points to its root. A step is an
    aggregate and a join, so a node with very many links is spread over tasks, and the links
    are checkpointed after each pair of steps.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while (now := _digest(links)) != before:
        links, before = _small_star(_large_star(links)).checkpoint(), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
