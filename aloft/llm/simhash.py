"""Near-duplicate documents by SimHash fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.components import connected_components
from aloft.llm.text import id_and_text

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENT_BITS = (22, 21, 21)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    segment_bits: tuple[int, ...] = SEGMENT_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included. Texts without words (empty or null) have fingerprint zero and are linked like any
    other. Repeated rows and ids each keep their row; a row without an id belongs to a component
    but never names one. An empty table gives no rows.

    Equal fingerprints are merged first, so copies cost one row each however many there are.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, max_distance, segment_bits))
    rooted = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")).checkpoint()
    # Only components of two fingerprints or more need their smallest id looked up.
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of the whole text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every shingle of
    ``shingle_words`` words counts as often as it occurs; a text of fewer words is one shingle.
    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it set.
    """
    @F.pandas_udf("long")
    def simhash(content: pd.Series) -> pd.Series:
        return pd.Series([_simhash(text, shingle_words) for text in content], dtype="int64")

    return id_and_text(docs).select("doc_id", simhash("content").alias("bits"))


def _simhash(text: bytes, shingle_words: int, block: int = 1 << 16) -> int:
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    line, take = b" ".join(words), min(shingle_words, len(words))
    starts, ends = starts[:len(words) - take + 1], ends[take - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), block):
        spans = zip(starts[at:at + block].tolist(), ends[at:at + block].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[i:j], 42) for i, j in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def hamming_ball(bits: int, radius: int) -> list[int]:
    """Every mask of ``bits`` bits with at most ``radius`` of them set."""
    return [sum(1 << bit for bit in chosen) for size in range(radius + 1) for chosen in combinations(range(bits), size)]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE,
                      segment_bits: tuple[int, ...] = SEGMENT_BITS) -> DataFrame:
    """Pairs ``a > b`` of distinct fingerprints (column ``bits``) at most ``max_distance`` bits apart.

    The 64 bits are cut into segments. If two fingerprints differ in ``max_distance`` bits over m
    segments, some segment differs in few: with r, extra = divmod(max_distance, m), one of the
    first ``extra + 1`` segments in at most r bits, or one of the others in at most r - 1. Each
    fingerprint is stored under its segments and looks up the small Hamming ball around each
    of them; the whole distance of every match is verified inside the join. For billions of
    fingerprints, take fewer and longer segments, of about log2(fingerprints) bits.
    """
    if sum(segment_bits) != 64:
        raise ValueError("segments must add up to 64 bits")
    radius, extra = divmod(max_distance, len(segment_bits))
    table, probes, shift = [], [], 0
    for number, width in enumerate(segment_bits):
        # The segment's number stands above its bits, so that one long holds both.
        key = f"(shiftrightunsigned(bits, {shift}) & {(1 << width) - 1}L)"
        table.append(f"{key} | {number << 40}L")
        if (reach := radius if number <= extra else radius - 1) >= 0:
            masks = ", ".join(f"{mask | number << 40}L" for mask in hamming_ball(width, reach))
            probes.append(f"transform(array({masks}), mask -> {key} ^ mask)")
        shift += width
    stored = distinct.select(F.col("bits").alias("b"), F.explode(F.expr(f"array({', '.join(table)})")).alias("key"))
    sought = distinct.select(F.col("bits").alias("a"), F.explode(F.expr(f"concat({', '.join(probes)})")).alias("key"))
    near = (sought["key"] == stored["key"]) & (sought["a"] > stored["b"]) \
        & (F.bit_count(sought["a"].bitwiseXOR(stored["b"])) <= max_distance)
    return sought.join(stored, near).select("a", "b").distinct()
