"""Passages that repeat themselves over and over, found with suffix trees of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aloft.llm.text import id_and_text

MIN_WORDS = 6
MIN_REPEATS = 4


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period, in words) and the ``collapsed`` text of every row of ``docs``.

    A run is a stretch of words that equal the word ``period`` places before them, for the smallest
    such period, which no neighbouring word extends. It counts from ``min_words`` words and
    ``min_repeats`` periods on. ``collapsed`` keeps the first period of each run and all words
    outside runs, joined by single spaces; a word is dropped if any run repeats it.

    Words are runs of anything but ASCII white space, compared exactly. A null or empty text has
    no runs and collapses to an empty one. Repeated rows and rows without an id each give a row;
    an empty table gives none. Texts are handled one by one, so a task holds one text's trees.
    """
    @F.pandas_udf("runs array<struct<start: int, length: int, period: int>>, collapsed binary")
    def found(content: pd.Series) -> pd.DataFrame:
        rows = []
        for text in content:
            words = text.split()
            runs = runs_of(words, min_words, min_repeats)
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(_collapsed(words, runs))))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return id_and_text(docs).select("doc_id", found("content").alias("found")).select(
        "doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def runs_of(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``, in order."""
    runs = []
    for start, end in recurring_stretches(words, min_words, min_repeats):
        numbers = {}
        symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words[start:end]]
        runs += [(start + at, length, period) for at, length, period in _runs(symbols, min_words, min_repeats)]
    return runs


def recurring_stretches(words: list[bytes], min_words: int, min_repeats: int) -> Iterator[tuple[int, int]]:
    """Disjoint stretches of ``words`` outside which no run can lie, in order; most texts have none.

    Behind its first period, each word of a run stood at most a period before. For each power of
    two, a stretch of such words long enough for a period between it and its half is taken, with
    the period before it.
    """
    last, since = {}, np.full(len(words), len(words), np.int64)
    for at, word in enumerate(words):
        if word in last:
            since[at] = at - last[word]
        last[word] = at
    inside, reach = np.zeros(len(words) + 1, np.int8), 1
    while (period := reach // 2 + 1) * min_repeats <= len(words):
        near = np.flatnonzero(np.diff(since <= reach, prepend=False, append=False))
        starts, ends = near[::2], near[1::2]
        long = ends - starts >= max(min_words - reach, (min_repeats - 1) * period)
        for start, end in zip(np.maximum(starts[long] - reach, 0).tolist(), ends[long].tolist()):
            inside[start:end] = 1
        reach *= 2
    bounds = np.flatnonzero(np.diff(inside, prepend=0)).tolist()
    return zip(bounds[::2], bounds[1::2])


def _runs(symbols: list[int], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs of a sequence of positive integers.

    Some period of every run is the longest Lyndon word that begins at its place, in the order of
    the symbols or in the opposite one. Such a word ends where the next smaller, or next greater,
    suffix begins. Each one whose neighbours can hold enough periods is extended to both sides by
    the longest common extension of its two ends.
    """
    n = len(symbols)
    ahead, behind = CommonExtensions(symbols), CommonExtensions(symbols[::-1])
    rank = ahead.rank.tolist()
    begin, follow = [], []
    for sign in (1, -1):
        waiting = []
        for at in range(n + 1):
            while waiting and sign * rank[waiting[-1]] > sign * rank[at]:
                begin.append(waiting.pop())
                follow.append(at)
            waiting.append(at)
    begin, follow = np.array(begin, np.int64), np.array(follow, np.int64)
    short = (follow < n) & ((follow - begin) * min_repeats <= n)
    begin, follow = begin[short], follow[short]
    start = begin - behind.length(n - begin, n - follow)
    end = follow + ahead.length(begin, follow)
    period, length = follow - begin, end - start
    own = length >= np.maximum(min_words, min_repeats * period)
    return sorted(set(zip(start[own].tolist(), length[own].tolist(), period[own].tolist())))


class CommonExtensions:
    """How far the suffixes at any two places of a sequence agree, in constant time each.

    That is the depth of the lowest common ancestor of their two leaves in the suffix tree: the
    least depth on the way from one leaf to the other in the tree's Euler tour. Only the lowest
    turn between neighbouring leaves can be least, so the tour is kept as one depth per leaf, with
    the minima of every power of two of them in a row. ``rank`` is each suffix's place in the tour,
    which is its place in the sorted order; the empty suffix comes first.
    """

    def __init__(self, symbols: list[int]):
        leaves, turns = euler_tour(symbols)
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima, span = [np.array(turns, np.int32)], 1
        while 2 * span <= len(turns):
            row = self.minima[-1]
            self.minima.append(np.minimum(row[:-span], row[span:]))
            span *= 2

    def length(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Common extensions of the suffixes at ``first`` and ``second``, which differ in every pair."""
        one, other = self.rank[first], self.rank[second]
        low, high = np.minimum(one, other) + 1, np.maximum(one, other) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for at in range(len(self.minima)):
            own = np.flatnonzero(level == at)
            row = self.minima[at]
            out[own] = np.minimum(row[low[own]], row[high[own] - (1 << at)])
        return out


def euler_tour(symbols: list[int]) -> tuple[list[int], list[int]]:
    """The leaves of the suffix tree of ``symbols`` from left to right, and the lowest depth before each.

    The tree is built by Ukkonen's algorithm, from left to right in linear time. Symbols are
    positive integers; a closing 0 gives every suffix a leaf of its own.
    """
    text = [*symbols, 0]
    n, width = len(text), max(text) + 1
    # Node 0 is the root. An edge is named by the node it ends in; leaves reach to the end of the text.
    begin, end, link, edges = [0], [0], [0], {}
    node = edge = length = 0  # the active point: a node, the place of an edge's first symbol, and steps along it
    pending = 0
    for at, symbol in enumerate(text):
        pending += 1
        fresh = 0
        while pending:
            if not length:
                edge = at
            key = node * width + text[edge]
            below = edges.get(key)
            if below is None:
                edges[key] = len(begin)
                begin.append(at)
                end.append(n)
                link.append(0)
                if fresh:
                    link[fresh] = node
                    fresh = 0
            else:
                size = end[below] - begin[below]
                if length >= size:
                    node, edge, length = below, edge + size, length - size
                    continue
                middle = begin[below] + length
                if text[middle] == symbol:
                    if fresh:
                        link[fresh] = node
                    length += 1
                    break
                split = len(begin)
                edges[key] = split
                edges[split * width + symbol] = split + 1
                edges[split * width + text[middle]] = below
                begin += [begin[below], at]
                end += [middle, n]
                link += [0, 0]
                begin[below] = middle
                if fresh:
                    link[fresh] = split
                fresh = split
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - pending + 1
    return _tour(begin, end, edges, n, width)


def _tour(begin: list[int], end: list[int], edges: dict[int, int], n: int, width: int) -> tuple[list[int], list[int]]:
    """Walk the tree with the edges of each node in the order of their symbols."""
    keys = np.fromiter(edges, np.int64, len(edges))
    order = np.argsort(keys)
    below = np.fromiter(edges.values(), np.int64, len(edges))[order]
    first = np.searchsorted(keys[order] // width, np.arange(len(begin) + 1)).tolist()
    below = below.tolist()
    leaves, turns, lowest = [], [], 0
    stack = [(0, 0)]
    while stack:
        node, above = stack.pop()
        # The depth above an edge is that of the node where the walk turned to it.
        lowest = min(lowest, above)
        depth = above + end[node] - begin[node]
        if first[node] == first[node + 1]:
            leaves.append(n - depth)
            turns.append(lowest)
            lowest = depth
        else:
            stack += [(child, depth) for child in below[first[node]:first[node + 1]][::-1]]
    return leaves, turns


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[at] for at in np.flatnonzero(kept).tolist()]
