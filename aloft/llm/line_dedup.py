"""Removal of lines that many documents share, kept reversible by exact references and cuckoo filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aloft.llm.cuckoo import CuckooFilter
from aloft.llm.text import id_and_text, unused_name

MIN_CHARS = 20
MIN_DOCUMENTS = 3
KEYS_PER_SHARD = 1_000_000
LEAST_SHARDS = 32
SALTS = 8


def line_keys(text: bytes, min_chars: int) -> Iterator[bytes | None]:
    """The key of each line: a digest of the stripped line with A-Z in lower case; none for short lines."""
    for line in text.split(b"\n"):
        line = line.strip().lower()
        # Up to four bytes make a character, so only lines of middling length have to be decoded.
        long = len(line) >= 4 * min_chars or len(line) >= min_chars <= len(line.decode("utf-8", "replace"))
        yield xxhash.xxh3_128_digest(line) if long else None


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``key`` and ``doc_id``: one row for each different long line of each document."""
    @F.pandas_udf("array<binary>")
    def keys(content: pd.Series) -> pd.Series:
        return pd.Series([list(set(line_keys(text, min_chars)) - {None}) for text in content], dtype=object)

    return id_and_text(docs).select("doc_id", F.explode(keys("content")).alias("key")).select("key", "doc_id")


@dataclass(frozen=True)
class LineIndex:
    """Which lines occur in which documents, with compact filters of the lines that repeat.

    ``references`` has a row per line key and document and ``counts`` the documents and the
    largest id per key: both are exact, so documents can be added and removed at any time.
    ``filters`` has one cuckoo filter per shard of keys, holding the keys found in at least
    ``min_documents`` documents. Most lines occur once; the filters turn them away before
    the exact tables are joined. Write the three tables out to keep an index between runs.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_documents: int = MIN_DOCUMENTS
    min_chars: int = MIN_CHARS

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> LineIndex:
        """Index a first set of documents."""
        references = line_references(docs, min_chars).checkpoint()
        counts = _count(references)
        repeated = counts.where(F.col("n_docs") >= min_documents).checkpoint()
        shards = max(LEAST_SHARDS, repeated.count() // KEYS_PER_SHARD)
        none = docs.sparkSession.createDataFrame([], "shard int, cells binary")
        filters = _updated_filters(none, repeated.select("key", F.lit(1).alias("change")), shards)
        return cls(references, counts, filters, shards, min_documents, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; their ids must be new to it."""
        added = line_references(docs, self.min_chars)
        return self._changed(self.references.unionByName(added), added)

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """The index without the documents listed in ``doc_ids`` (column ``doc_id``)."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi")
        return self._changed(self.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id"), gone)

    def _changed(self, references: DataFrame, changes: DataFrame) -> LineIndex:
        """Count the touched keys anew, and tell the filters which keys began or ceased to repeat."""
        touched, references = changes.select("key").distinct().checkpoint(), references.checkpoint()
        recount = _count(references.join(touched, "key", "left_semi"))
        counts = self.counts.join(touched, "key", "left_anti").unionByName(recount).checkpoint()
        before, now = self.repeated().select("key", F.lit(1).alias("was")), \
            counts.where(F.col("n_docs") >= self.min_documents).select("key", F.lit(1).alias("is"))
        keys = before.join(now, "key", "full").select("key", F.expr("ifnull(is, 0) - ifnull(was, 0)").alias("change"))
        filters = _updated_filters(self.filters, keys, self.shards).checkpoint()
        return replace(self, references=references, counts=counts, filters=filters)

    def repeated(self) -> DataFrame:
        """``key``, ``n_docs`` and ``last_id`` of the lines found in enough documents."""
        return self.counts.where(F.col("n_docs") >= self.min_documents)

    def repeats_in(self, references: DataFrame) -> DataFrame:
        """The rows of ``references`` whose line repeats and is kept in a document of a larger id."""
        maybe = _filtered(references, self.filters, self.shards)
        # Written out, so that the join has plain shuffles on both sides and a very common line is split over tasks.
        return maybe.join(self.repeated().checkpoint(), "key").where("doc_id <> last_id").select("key", "doc_id")


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``doc_id``, ``n_lines`` (before), ``n_dropped`` and the remaining ``text`` of every row of ``docs``.

    Lines are compared stripped and with A-Z in lower case. A line of at least ``min_chars``
    characters found in at least ``min_documents`` documents stays only in the one with the
    largest id, there each time it occurs. An ``index`` made before must cover ``docs``; by
    default one is made of them.

    A null or empty text is one empty line. Repeated rows count as documents of their own and
    are all treated alike. A row without an id is counted but keeps all its lines. An empty
    table gives no rows.
    """
    lines, text = _edited(docs.select("doc_id", "text"), index)
    return lines.select("doc_id", "edit.n_lines", "edit.n_dropped", F.coalesce(text, F.lit("")).alias("text"))


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` with all its columns, and ``text`` as :func:`drop_repeated_lines` leaves it (null stays null)."""
    lines, text = _edited(docs, index)
    return lines.select(*(text.alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns))


def _edited(docs: DataFrame, index: LineIndex | None) -> tuple[DataFrame, Column]:
    """``docs`` with a struct of what was dropped, named ``edit`` or longer, and the column of remaining text."""
    index = index or LineIndex.of(docs)
    min_chars, id_name, keys, edit = index.min_chars, *(unused_name(docs, name) for name in ("id", "keys", "edit"))

    @F.pandas_udf("n_lines long, n_dropped long, kept binary")
    def without(content: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(content, keys):
            n_lines, kept = text.count(b"\n") + 1, None
            if drop is not None:
                drop = set(drop)
                kept = [line for line, key in zip(text.split(b"\n"), line_keys(text, min_chars)) if key not in drop]
            rows.append((n_lines, 0, None) if kept is None else (n_lines, n_lines - len(kept), b"\n".join(kept)))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept"])

    dropped = index.repeats_in(index.references).groupBy(F.col("doc_id").alias(id_name)).agg(F.collect_set("key").alias(keys))
    joined = docs.join(dropped, docs["doc_id"] == dropped[id_name], "left")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return joined.withColumn(edit, without(content, keys)), F.coalesce(F.col(edit)["kept"].cast("string"), "text")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _as_numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _updated_filters(filters: DataFrame, keys: DataFrame, shards: int) -> DataFrame:
    """Add keys with ``change`` 1 to their shard's filter and remove those with -1.

    Keys with change 0 are at hand because a filter that is full is built anew. A shard has
    about ``KEYS_PER_SHARD`` keys, so it fits in one task.
    """
    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        numbers, change = _as_numbers(changes["key"]), changes["change"].to_numpy()
        fits = False
        if len(old):
            cuckoo = CuckooFilter(np.frombuffer(old["cells"].iloc[0], np.uint16).copy())
            cuckoo.remove(numbers[change < 0])
            fits = cuckoo.add(numbers[change > 0])
        room = np.count_nonzero(change >= 0)
        while not fits:
            cuckoo = CuckooFilter.sized_for(room)
            fits, room = cuckoo.add(numbers[change >= 0]), 2 * room
        shard = old["shard"].iloc[0] if len(old) else changes["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "cells": [cuckoo.cells.tobytes()]})

    keyed = keys.select("key", "change", _shard(shards))
    return filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInPandas(update, "shard int, cells binary")


def _filtered(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The references whose key its shard's filter may hold.

    Each shard is split by document id into ``SALTS`` places, and each place gets a copy of the
    shard's filter ahead of its references, so a very common line is spread over tasks and a
    task holds one filter and one batch of references at a time.
    """
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, cuckoo = None, None
        for batch in batches:
            places = batch["place"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                if batch["cells"][start].is_valid:
                    cuckoo, start = CuckooFilter(np.frombuffer(batch["cells"][start].as_py(), np.uint16)), start + 1
                elif places[start] != place:
                    cuckoo = None  # no line of this shard repeats
                place = places[end - 1]
                if cuckoo is not None and start < end:
                    rows = batch.select(["key", "doc_id"]).slice(start, end - start)
                    yield rows.filter(pa.array(cuckoo.contains(_as_numbers(rows["key"].to_pylist()))))

    id_type = references.schema["doc_id"].dataType
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    rows = references.select(_shard(shards), "key", "doc_id").select(
        (F.col("shard") * SALTS + salt).alias("place"), F.lit(None).cast("binary").alias("cells"), "key", "doc_id")
    ahead = filters.select(F.explode(F.sequence(F.col("shard") * SALTS, F.col("shard") * SALTS + SALTS - 1)).alias("place"),
                           "cells", F.lit(None).cast("binary").alias("key"), F.lit(None).cast(id_type).alias("doc_id"))
    ordered = ahead.unionByName(rows).repartition("place").sortWithinPartitions("place", F.col("cells").isNull())
    return ordered.mapInArrow(known, references.select("key", "doc_id").schema)
