"""Removal of sentences inside runs of consecutive sentences that occurred before."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text

MIN_SENTENCES = 2
MIN_WORDS = 20
BREAK = re.compile(rb"[.!?]+[\x20\x09-\x0D]+|\n[\x20\x09-\x0D]*")


def sentences(text: bytes) -> list[bytes]:
    """The text cut behind end marks with white space, and behind line ends; joined, they are the text again."""
    ends = [match.end() for match in BREAK.finditer(text)]
    return [part for part in map(text.__getitem__, map(slice, [0, *ends], [*ends, len(text)])) if part]


def runs(parts: list[bytes], min_sentences: int, min_words: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Hashes and places (first sentence, end) of the shortest runs that begin or end at each sentence, in order.

    A run has at least ``min_sentences`` sentences and takes in more until it has ``min_words``
    words. Those that begin at a sentence and those that end with one cover every longer run
    together, up to its last sentence. White space and the case of A-Z do not count.
    """
    words = [part.lower().split() for part in parts]
    reach = np.concatenate(([0], np.cumsum([len(row) for row in words]))).astype(np.int64)
    at = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(reach, reach + min_words), at + min_sentences).tolist()
    starts = np.minimum(np.searchsorted(reach, reach - min_words, "right") - 1, at - min_sentences).tolist()
    places = sorted({(start, end) for start, end in [*enumerate(ends), *zip(starts, at.tolist())] if 0 <= start and end <= len(parts)})
    digests = b"".join(xxhash.xxh3_64_digest(b" ".join(row)) for row in words)
    return [xxhash.xxh3_64_intdigest(digests[8 * start:8 * end]) >> 1 for start, end in places], places


def drop_repeated_sentences(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that lose sentences: ``doc_id``, ``n_removed``, ``first_ids`` and the remaining ``text``.

    Runs of ``min_sentences`` consecutive sentences (more where they are short, see
    :func:`runs`) are hashed and counted over all documents. Where a run occurs again, its first
    occurrence stays, by document id and then by place, and the sentences of all others go.
    ``first_ids`` lists the documents that keep the first occurrences. Counts and first
    occurrences are aggregated before the shuffle, so a very common run is one row per task.

    Null, empty and short texts have no runs and give no row, nor do documents that stay as they
    are. Rows that share an id are one document. Rows without an id are never changed, but a run
    can have its first occurrence there. An empty table gives no rows.
    """
    @F.pandas_udf("array<bigint>")
    def codes(content: pd.Series) -> pd.Series:
        return pd.Series([runs(sentences(text), min_sentences, min_words)[0] for text in content], dtype=object)

    content = id_and_text(docs)
    spans = content.select("doc_id", F.posexplode(codes("content")).alias("at", "code"))
    # Written out, so that the join has plain shuffles on both sides and a very common run is split over tasks.
    first = spans.groupBy("code").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1") \
        .select("code", "first").checkpoint()
    later = spans.join(first, "code").where(F.struct("doc_id", "at") != F.col("first"))
    by_document = later.groupBy("doc_id").agg(F.collect_set("at").alias("runs"),
                                              F.array_sort(F.collect_set("first.doc_id")).alias("first_ids"))

    @F.pandas_udf("n_removed int, text binary")
    def remaining(content: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(content, repeated):
            parts = sentences(text)
            places = runs(parts, min_sentences, min_words)[1]
            gone = {at for run in own.tolist() for at in range(*places[run])}
            rows.append((len(gone), b"".join(part for at, part in enumerate(parts) if at not in gone)))
        return pd.DataFrame(rows, columns=["n_removed", "text"])

    edited = content.join(by_document, "doc_id").select("doc_id", "first_ids", remaining("content", "runs").alias("edit"))
    return edited.select("doc_id", "edit.n_removed", "first_ids", F.col("edit.text").cast("string").alias("text"))
