"""Repeated passages found with a sparse suffix array over all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text, rolling_hashes, word_hashes

MIN_WORDS = 50
WINDOW = 28
SEED_WORDS = 5
NEIGHBOURS = 16


def anchors(codes: np.ndarray, min_words: int, window: int) -> np.ndarray:
    """Places of the suffixes to keep: in each ``window`` places in a row, those whose next words hash lowest.

    The choice depends on the words alone, so copies of a passage of ``min_words`` words keep a
    suffix at the same place among its first ``window`` words.
    """
    if len(codes) < min_words:
        return np.empty(0, np.int64)
    seeds = rolling_hashes(codes, SEED_WORDS)[:len(codes) - min_words + window]
    lowest = _sliding(np.minimum, seeds, window)
    # A place is lowest in some window if it equals the highest of the minima around it.
    return np.flatnonzero(seeds == _sliding(np.maximum, np.pad(lowest, window - 1), window))


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The minimum or maximum of each ``size`` values in a row."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, window: int = WINDOW,
                      neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (in words) and ``copy_of``: passages that occur in an earlier place.

    Suffixes are kept at places chosen by content and sorted by their first
    ``min_words - window + 1`` words, then by document and place. Each is compared with the
    ``neighbours`` before it that begin alike: the match is extended word by word to the left and
    right, and counts if it has ``min_words`` words. Where more suffixes begin alike, a match can
    lie further back, so every run of ``min_words`` words around such a suffix that no neighbour
    holds is also looked up by its hash. Overlapping matches of a document are joined into one
    passage; ``copy_of`` is the smallest id it was matched with. The first copy of a passage, by
    document id and then by place, is not listed.

    Words are runs of anything but ASCII white space, compared exactly. Suffixes whose beginning
    occurs once are dropped before texts are joined. The order is global, so a beginning that
    very many documents share is spread over tasks, and rows at the edges of tasks are compared
    in a second step.

    Null and short texts have no passages. Rows that share an id, and rows without one, are
    not compared among themselves; the latter are not listed. An empty table gives no rows.
    """
    prefix = min_words - window + 1
    content = id_and_text(docs).where("doc_id IS NOT NULL")

    @F.pandas_udf("places array<int>, codes array<bigint>")
    def suffixes(content: pd.Series) -> pd.DataFrame:
        rows = []
        for codes in word_hashes(content):
            places = anchors(codes, min_words, window)
            rows.append((places.astype(np.int32), rolling_hashes(codes, prefix)[places].view(np.int64)))
        return pd.DataFrame(rows, columns=["places", "codes"])

    kept = content.select("doc_id", suffixes("content").alias("kept")) \
        .select("doc_id", F.explode(F.arrays_zip("kept.places", "kept.codes")).alias("suffix")) \
        .select("doc_id", F.col("suffix.places").alias("place"), F.col("suffix.codes").alias("code"))
    # Written out, so that the join has plain shuffles on both sides and a very common beginning is split over tasks.
    shared = kept.groupBy("code").agg(F.count("*").alias("n")).where("n > 1") \
        .select("code", (F.col("n") > neighbours + 1).alias("common")).checkpoint()
    by_document = kept.join(shared, "code").groupBy("doc_id").agg(
        F.collect_set("place").alias("places"), F.collect_set(F.when(F.col("common"), F.col("place"))).alias("common"))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    row_type = f"code bigint, doc_id {id_type}, place int, windows int, context binary"
    before, after = window - 1, min_words
    rows = content.join(by_document, "doc_id").mapInArrow(_with_context(prefix, before, after), row_type)
    order = ["code", "doc_id", "place"]
    match_type = f"doc_id {id_type}, start int, end int, copy_of {id_type}, edge struct<{row_type.replace(' ', ': ').replace(',:', ',')}>, unseen array<bigint>"
    compare = _compare_neighbours(before, min_words, neighbours)
    # Kept as it is, because another run could cut the order into tasks at other places.
    found = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, match_type).checkpoint()
    edges = found.where("edge IS NOT NULL").select("edge.*").repartition(1).sortWithinPartitions(*order)
    near = found.unionByName(edges.mapInArrow(compare, match_type)).where("end IS NOT NULL").select("doc_id", "start", "end", "copy_of")
    return _joined(near.unionByName(_far_matches(found.where("unseen IS NOT NULL"), min_words)), id_type)


def _far_matches(rows: DataFrame, min_words: int) -> DataFrame:
    """Matches of the ``unseen`` runs of words with the first place that holds the same run, one row per suffix.

    A run that a neighbour holds is not among them, so even a very common one is here in few
    documents; first places are aggregated before the shuffle.
    """
    runs = rows.select("doc_id", F.col("start").alias("place"), F.posexplode("unseen").alias("back", "run")) \
        .where("run <> 0").select("run", "doc_id", "place", (F.col("place") - F.col("back")).alias("start"))
    here = F.struct("doc_id", "start")
    first = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(here).alias("first")).where("n > 1").select("run", "first").checkpoint()
    return runs.join(first, "run").where(here > F.col("first")).groupBy("doc_id", "place").agg(
        F.min("start").alias("start"), (F.max("start") + min_words).alias("end"), F.min("first.doc_id").alias("copy_of")).drop("place")


def _with_context(prefix: int, before: int, after: int):
    """Rows of a suffix each, with hashes of the words around its place (0 beyond the text).

    ``windows`` says for how many runs of words, which begin at its place and just before, the
    suffix answers. Those with a common beginning share out all runs that reach one of them.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch["content"])
            for at, (codes, places, common) in enumerate(zip(word_hashes(texts), batch["places"], batch["common"])):
                places, common = np.sort(places.values.to_numpy()), np.sort(common.values.to_numpy())
                windows = np.zeros(len(places), np.int32)
                windows[np.searchsorted(places, common)] = np.minimum(np.diff(common, prepend=-1), before + 1)
                padded = np.concatenate((np.zeros(before, np.uint32), codes.astype(np.uint32) | np.uint32(1), np.zeros(after, np.uint32)))
                around = padded[places[:, None] + np.arange(before + after)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(rolling_hashes(codes, prefix)[places].view(np.int64)),
                    batch["doc_id"].take(pa.array(np.full(len(places), at))), pa.array(places.astype(np.int32)),
                    pa.array(windows), pa.array([row.tobytes() for row in around], pa.binary())], ["code", "doc_id", "place", "windows", "context"])
    return contexts


def _compare_neighbours(before: int, min_words: int, neighbours: int):
    """Compare sorted suffixes with those just before them; pass on the first and last rows as edges, each once.

    Suffixes that answer for runs of words pass on hashes of those that none of the rows before holds.
    """
    backs, columns = np.arange(before + 1), ["doc_id", "start", "end", "copy_of", "edge", "unseen"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            old = held.num_rows if held else 0
            rows = pa.Table.from_batches([*held.to_batches(), batch] if held else [batch]).combine_chunks()
            code, place = rows["code"].to_numpy(), rows["place"].to_numpy()
            around = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint32).reshape(len(code), -1)
            # All matches of a suffix hold its place, so one row can span them; the farthest neighbour has the least id.
            start, end, other = place.copy(), place.copy(), np.full(len(code), -1)
            unseen = backs < rows["windows"].to_numpy()[:, None]
            unseen[:old] = False
            for back in range(1, min(neighbours, len(code) - 1) + 1):
                later = np.flatnonzero(code[back:] == code[:-back]) + back
                later = later[later >= old]
                same = (around[later] == around[later - back]) & (around[later] != 0)
                left = _run_length(same[:, :before][:, ::-1])
                right = _run_length(same[:, before:])
                long = left + right >= min_words
                later, left, right = later[long], left[long], right[long]
                start[later] = np.minimum(start[later], place[later] - left)
                end[later] = np.maximum(end[later], place[later] + right)
                other[later] = later - back
                unseen[later] &= (backs > left[:, None]) | (backs < min_words - right[:, None])
            own = np.flatnonzero(other >= 0)
            yield _matches(rows, start[own], end[own], own, other[own])
            yield _unseen(rows, around, unseen)
            if seen < neighbours:
                yield _edges(rows.slice(old, neighbours - seen))
            seen += batch.num_rows
            held = rows.slice(max(0, len(code) - neighbours))
        if seen > neighbours:
            yield _edges(held.slice(max(0, held.num_rows - (seen - neighbours))))

    def _matches(rows: pa.Table, start, end, own, other) -> pa.RecordBatch:
        ids = rows["doc_id"].combine_chunks()
        edge, none = pa.nulls(len(own), pa.struct(list(rows.schema))), pa.nulls(len(own), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(own)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                                           ids.take(pa.array(other)), edge, none], columns)

    def _unseen(rows: pa.Table, around: np.ndarray, unseen: np.ndarray) -> pa.RecordBatch:
        # A run that goes beyond the text ends in 0.
        unseen = unseen & (around[:, before - backs + min_words - 1] != 0)
        own = np.flatnonzero(unseen.any(axis=1))
        hashes = rolling_hashes(around[own].ravel().astype(np.uint64), min_words)
        hashes = hashes[np.arange(len(own))[:, None] * around.shape[1] + before - backs] if len(own) else np.empty((0, len(backs)), np.uint64)
        sizes = rows["windows"].to_numpy()[own]
        runs = np.where(unseen[own], hashes, np.uint64(0)).view(np.int64)[backs < sizes[:, None]]
        ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        ids, none = rows["doc_id"].combine_chunks(), pa.nulls(len(own), pa.int32())
        return pa.RecordBatch.from_arrays([
            ids.take(pa.array(own)), rows["place"].combine_chunks().take(pa.array(own)), none, pa.nulls(len(own), ids.type),
            pa.nulls(len(own), pa.struct(list(rows.schema))), pa.ListArray.from_arrays(pa.array(ends), pa.array(runs))], columns)

    def _edges(rows: pa.Table) -> pa.RecordBatch:
        none, ids = pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), rows.schema.field("doc_id").type)
        edge = rows.combine_chunks().to_struct_array().combine_chunks()
        return pa.RecordBatch.from_arrays([ids, none, none, ids, edge, pa.nulls(len(rows), pa.list_(pa.int64()))], columns)

    return compare


def _run_length(same: np.ndarray) -> np.ndarray:
    """How many columns from the first on are true, for each row."""
    return np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1)) if same.size else np.zeros(len(same), np.int64)


def _joined(matches: DataFrame, id_type: str) -> DataFrame:
    """Join the overlapping matches of each document."""
    @F.pandas_udf("array<struct<start: int, end: int, first: int>>")
    def joined(starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for start, end in zip(starts, ends):
            spans = []
            for at in np.argsort(start, kind="stable").tolist():
                if spans and start[at] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], int(end[at]))
                else:
                    spans.append({"start": int(start[at]), "end": int(end[at]), "first": at})
            out.append(spans)
        return pd.Series(out, dtype=object)

    distinct = matches.groupBy("doc_id", "start", "end").agg(F.min("copy_of").alias("copy_of"))
    spans = distinct.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "copy_of"))).alias("spans"))
    passages = spans.select("doc_id", "spans", F.explode(joined("spans.start", "spans.end")).alias("passage"))
    inside = F.filter("spans", lambda span: (span["start"] >= F.col("passage.start")) & (span["end"] <= F.col("passage.end")))
    return passages.select("doc_id", "passage.start", "passage.end", F.array_min(F.transform(inside, lambda span: span["copy_of"])).alias("copy_of"))
