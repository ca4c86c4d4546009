"""Benchmark decontamination by greedy string tiling of documents with benchmark items."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text, rolling_hashes

MIN_TILE = 5
MIN_COVERAGE = 0.5
FIRST_TILE = 20
BLOCK_CHARS = 20_000_000
WORD = re.compile(r"\w+")
MATCH_TYPE = "array<struct<item: int, covered: int, tiles: int>>"


def words(text: str) -> list[str]:
    """Words in lower case, without signs and white space."""
    return WORD.findall(text.lower())


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Longest common runs of words that do not overlap, as (start in pattern, start in text, length).

    Both arrays hold word hashes. Runs of a search length are found by Karp-Rabin hashes over
    words not yet covered, extended as far as they match and marked from the longest down. The
    search length starts at ``FIRST_TILE``, grows when much longer runs turn up, and is halved
    until no run of ``min_tile`` words is left. Since tiles may lie in any order, a passage
    whose sentences were rearranged is covered as well.
    """
    tiles, free_pattern, free_text = [], np.ones(len(pattern), bool), np.ones(len(text), bool)
    search = max(min_tile, min(FIRST_TILE, len(pattern)))
    while True:
        found = _common_runs(pattern, text, free_pattern, free_text, search)
        if found and found[0][0] > 2 * search:
            search = found[0][0]
            continue
        for length, i, j in found:
            # A run of which a longer tile took a part is found again, shortened, at the same or a smaller length.
            if free_pattern[i:i + length].all() and free_text[j:j + length].all():
                free_pattern[i:i + length] = free_text[j:j + length] = False
                tiles.append((i, j, length))
        if not found:
            if search == min_tile:
                return sorted(tiles)
            search = max(min_tile, search // 2)


def _common_runs(pattern, text, free_pattern, free_text, length: int) -> list[tuple[int, int, int]]:
    """(length, start in pattern, start in text) of maximal common runs of free words, longest first."""
    at = defaultdict(list)
    for j, code in _free_hashes(text, free_text, length):
        at[code].append(j)
    runs, reached = [], defaultdict(int)
    for i, code in _free_hashes(pattern, free_pattern, length):
        for j in at.get(code, ()):
            if reached[j - i] > i:
                continue  # inside a run that began earlier
            end = 0
            while i + end < len(pattern) and j + end < len(text) and pattern[i + end] == text[j + end] \
                    and free_pattern[i + end] and free_text[j + end]:
                end += 1
            reached[j - i] = i + end
            if end >= length:
                runs.append((end, i, j))
    return sorted(runs, key=lambda run: (-run[0], run[1], run[2]))


def _free_hashes(codes: np.ndarray, free: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    hashes = rolling_hashes(codes, length)
    taken = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(taken[length:] == taken[:len(hashes)]) if len(hashes) else []
    return zip(np.asarray(starts, np.int64).tolist(), hashes[starts].tolist() if len(hashes) else [])


class ItemBlock:
    """Some benchmark items, with an index from the hash of each run of ``min_tile`` words to its items."""

    def __init__(self, texts: list[str], min_tile: int):
        self.min_tile, self.codes, self.items = min_tile, {}, []
        seeds = defaultdict(set)
        for number, text in enumerate(texts):
            item = np.array([self.codes.setdefault(word, xxhash.xxh64_intdigest(word)) for word in words(text)], np.uint64)
            self.items.append(item)
            for seed in rolling_hashes(item, min_tile).tolist():
                seeds[seed].add(number)
        self.seeds = dict(seeds)
        self.sorted_seeds = np.array(sorted(seeds), np.uint64)

    def matches(self, text: str, min_coverage: float) -> list[tuple[int, int, int]]:
        """(item, words covered, tiles) for each item that the text covers well enough."""
        found = words(text)
        codes = np.fromiter((self.codes.get(word, 0) for word in found), np.uint64, len(found))
        hashes = rolling_hashes(codes, self.min_tile)
        if not len(hashes) or not len(self.sorted_seeds):
            return []
        near = np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)
        places = defaultdict(list)
        for at in np.flatnonzero(self.sorted_seeds[near] == hashes).tolist():
            for number in self.seeds[int(hashes[at])]:
                places[number].append(at)
        out = []
        for number, starts in places.items():
            item = self.items[number]
            # Tiles lie where seeds match, so only those words are tiled, kept apart by a word that matches none.
            pieces, end = [], -1
            for start in starts:
                if start > end:
                    pieces.append(np.zeros(1, np.uint64))
                pieces.append(codes[max(start, end):start + self.min_tile])
                end = start + self.min_tile
            tiles = greedy_tiles(item, np.concatenate(pieces), self.min_tile)
            covered = sum(length for _, _, length in tiles)
            if covered >= min_coverage * len(item):
                out.append((number, covered, len(tiles)))
        return out


def contaminated(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE,
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles``: documents that hold a benchmark item.

    A document holds an item if runs of at least ``min_tile`` words that they share, in any order
    and not overlapping, cover ``min_coverage`` of the item's words. Case, signs and white space
    do not count. The benchmark is the query set: it is read in blocks of about ``block_chars``
    characters, each sent to all tasks and held against every document, so documents are never
    shuffled and one that occurs very often costs no more than any other.

    Items and texts that are null, empty or shorter than ``min_tile`` words match nothing.
    Repeated documents and items give a row each; an empty table on either side gives no rows.
    """
    content = id_and_text(docs)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"{docs.select('doc_id').schema.toDDL()}, item_id {item_type}, coverage double, tiles int"
    blocks = [_block_matches(content, block, min_tile, min_coverage, item_type) for block in _blocks(benchmark, block_chars)]
    return reduce(DataFrame.unionByName, blocks) if blocks else docs.sparkSession.createDataFrame([], schema)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _block_matches(content: DataFrame, rows: list[Row], min_tile: int, min_coverage: float, item_type: str) -> DataFrame:
    spark = content.sparkSession
    items = spark.sparkContext.broadcast(ItemBlock([row["text"] for row in rows], min_tile))
    sizes = [len(item) for item in items.value.items]
    # The block's own numbers stand for the items inside tasks; their ids are joined back.
    ids = spark.createDataFrame([(number, row["item_id"], sizes[number]) for number, row in enumerate(rows)],
                                f"item int, item_id {item_type}, n_words int")

    @F.pandas_udf(MATCH_TYPE)
    def matches(texts: pd.Series) -> pd.Series:
        found = (items.value.matches(text.decode("utf-8", "replace"), min_coverage) for text in texts)
        return pd.Series([[dict(zip(("item", "covered", "tiles"), row)) for row in rows] for rows in found], dtype=object)

    return content.select("doc_id", F.inline(matches("content"))).join(ids, "item").select(
        "doc_id", "item_id", (F.col("covered") / F.col("n_words")).alias("coverage"), "tiles")
