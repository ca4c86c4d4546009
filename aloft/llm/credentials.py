"""Secrets in text: plain patterns, and weak parts that count once complementary parts stand near each other.

Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns that count by themselves, with the group to measure and its least length, in the order of ties.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Parts of a credential that mean little alone: who, with which secret, and where.
WEAK = {
    "identifier": r"""(?:\b|(?<=_))(?i:username|user|login|client_?id|account|access_?key_?id)["']?\x20?[:=]\x20?["']?[A-Za-z0-9_.@-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_])(?=[A-Za-z+/]*+[0-9])[A-Za-z0-9+/]{32,}+",
    "endpoint": r"\b(?i:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9.-]+(?::[0-9]+)?",
}
SCOPE_CHARS = 400
SPAN = "array<struct<start: int, rank: int, kind: string, end: int>>"
RANKS = {kind: rank for rank, kind in enumerate([*STRONG, *WEAK])}


PIECE = "array<struct<kind: string, gap: int, size: int, counts: boolean>>"


def _pieces(kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """The leftmost matches of ``pattern`` in ``text``, in order, each with the length of the text before it.

    The pieces between the matches and the matches themselves take turns in the text, so the
    sums of their lengths are the positions. A match counts if its ``group`` is long enough.
    """
    quoted = F.lit(pattern)
    lengths = F.arrays_zip(F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
                           F.transform(F.regexp_extract_all("text", quoted, F.lit(0)), F.length).alias("size"),
                           F.transform(F.regexp_extract_all("text", quoted, F.lit(group)), F.length).alias("measured"))
    found = F.transform(lengths, lambda row: F.struct(F.lit(kind).alias("kind"), row["gap"].alias("gap"), row["size"].alias("size"),
                                                      (row["measured"] >= least).alias("counts")))
    return F.when(F.col("text").rlike(pattern), found).otherwise(F.array().cast(PIECE))


def _located(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and the ``base`` and ``weak`` spans of every row of ``docs``.

    Lengths are summed over rows, one per match, so the time grows with the text and not with its
    square. Ids may repeat, so rows get numbers of their own; everything stays with its number.
    """
    pieces = F.concat(*(_pieces(kind, *rule) for kind, rule in STRONG.items()), *(_pieces(kind, rule) for kind, rule in WEAK.items()))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = numbered.select("row", "doc_id", F.posexplode_outer(pieces).alias("place", "piece")) \
        .select("row", "doc_id", "place", "piece.*").repartition("row")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(Window.partitionBy("row", "kind").orderBy("place"))
    rank = F.get(F.array(*map(F.lit, RANKS.values())), F.array_position(F.array(*map(F.lit, RANKS)), F.col("kind")).cast("int") - 1)
    span = F.struct((F.col("end") - F.col("size")).cast("int").alias("start"), rank.alias("rank"), "kind", F.col("end").cast("int").alias("end"))
    strong = F.col("kind").isin(*STRONG)
    return rows.withColumn("end", end).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("counts") & strong, span))).alias("base"),
        F.collect_list(F.when(F.col("counts") & ~strong, span)).alias("weak"))


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``doc_id``, the ``base`` spans and the ``linked`` spans of every row of ``docs``.

    Spans are structs with kind, start and end in characters, ordered by start and then by kind as
    listed above. ``base`` holds the matches of the ``STRONG`` patterns. ``linked`` holds ``WEAK``
    parts that make up a credential together: a secret (a ``key``, ``assign`` or ``hex`` span) and an
    identifier or endpoint that begin at most ``scope_chars`` characters apart. An ``access`` span
    says who, not with which secret, so it counts as an identifier.

    A null or empty text has no spans. Repeated rows each give a row, rows without an id too; an
    empty table gives no rows.
    """
    found = _located(docs).checkpoint()  # both sides of the join below read it
    linked = _linked(found, scope_chars).groupBy("row").agg(F.sort_array(F.collect_set("span")).alias("linked"))
    return found.join(linked, "row", "left").select("doc_id", "base", F.coalesce("linked", F.array().cast(SPAN)).alias("linked"))


def _linked(found: DataFrame, scope_chars: int) -> DataFrame:
    """``row`` and ``span`` of the weak parts with a complementary part in reach.

    An interval join: both sides are keyed by row and stretch of ``scope_chars`` characters, one
    side also by the two stretches around its own. A stretch holds few parts, however long the text.
    """
    parts = found.where(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("span")) \
        .withColumn("stretch", F.floor(F.col("span.start") / scope_chars))
    is_secret = ~F.col("span.kind").isin("identifier", "endpoint", "access")

    def beside(own: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(F.col("row").alias("other_row"), F.col("span.start").alias("other_start"),
                               (F.col("span.kind") == "access").alias("other_access"), F.explode(
            F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("other_stretch"))
        near = (F.col("row") == F.col("other_row")) & (F.col("stretch") == F.col("other_stretch")) \
            & (F.abs(F.col("span.start") - F.col("other_start")) <= scope_chars) \
            & ~(F.col("other_access") & F.col("other_start").between(F.col("span.start"), F.col("span.end")))  # part of the key itself
        return own.join(others, near, "left_semi").select("row", "span")

    secrets, complements = parts.where(is_secret), parts.where(~is_secret)
    return beside(secrets.where("span.kind = 'key'"), complements).union(beside(complements.where("span.kind <> 'access'"), secrets))
