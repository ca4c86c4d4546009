"""Spelling variants: words one letter apart, grouped under the far more frequent form of each.

Near words are found with FM-indexes of the vocabulary, read in both directions. If two words
differ in one letter, one half of the longer word stands unchanged in the other. So two searches
suffice: match the left half exactly and extend it to the right with one error, or match the right
half and extend it to the left. Words are brought together by these halves, so no task indexes the
whole vocabulary.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 7
MIN_COUNT = 2
RATIO = 10
WORDS_PER_INDEX = 50_000


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: every run of Latin letters in the texts, with A-Z in lower case (null: none)."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO,
                      words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every different word.

    ``words`` has one row per occurrence; those shorter than ``min_chars`` characters or with fewer
    than ``min_count`` occurrences are left out. ``n_near`` counts the words that differ by exactly
    one inserted, deleted or replaced character. The most frequent of them (of equal ones, the first
    in code-point order) is the ``form`` of a word if it occurs at least ``ratio`` times as often,
    with ``form_n`` occurrences; otherwise both are null. ``root`` is where the forms lead in the
    end, the word itself if it has none.

    Null words do not count. An empty table gives no rows.
    """
    counted = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count).checkpoint()
    best = near_words(counted, words_per_index).distinct().groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    frequent = F.col("best.near_n") >= ratio * F.col("n")
    best = best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                       F.when(frequent, F.col("best.near_n")).alias("form_n")).checkpoint()
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = _roots(best.where("form IS NOT NULL").select("word", F.col("form").alias("root")), most / min_count, ratio)
    return counted.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))


def _roots(links: DataFrame, growth: float, ratio: float) -> DataFrame:
    """Follow the links of each word to the last one; every round doubles the steps taken.

    Counts grow by ``ratio`` at each step, so the whole ``growth`` allows few steps.
    """
    steps = math.log(max(growth, 1)) / math.log(ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return links


def near_words(counted: DataFrame, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n``: all pairs of words one character apart, some more than once.

    ``counted`` has each ``word`` once with its ``n``. Both halves of a word look for the words that
    hold them: of its own length, or shorter by one. Where more than ``words_per_index`` words share
    a half, they are dealt over several indexes, and each part looks in all of them.
    """
    size = F.length("word")

    def halves(lengths: list[Column]) -> DataFrame:
        """Rows for both ends that a word of each length would match exactly."""
        ends = [F.struct(F.lit(side).alias("side"), half.alias("half")) for length in lengths for side, half in (
            ("left", F.substring("word", F.lit(1), F.floor(length / 2).cast("int"))),
            ("right", F.right("word", F.ceil(length / 2).cast("int"))))]
        own = F.col("word").alias("word"), F.col("n").alias("n")  # columns of their own, as both results meet again
        return counted.select(*own, F.inline(F.array_distinct(F.array(*ends))))

    held, sought = halves([size, size + 1]), halves([size])
    # At most one row for every words_per_index rows of held.
    hot = held.groupBy("side", "half").agg(F.ceil(F.count("*") / words_per_index).cast("int").alias("parts")).where("parts > 1")
    indexes = counted.count() * 3 // words_per_index + 1
    part, parts = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.coalesce("parts", F.lit(1)).alias("parts")

    def dealt(rows: DataFrame, place: Column) -> DataFrame:
        """Copy the rows of hot halves to every place where one part meets another."""
        rows = rows.join(F.broadcast(hot), ["side", "half"], "left").select("side", "half", "word", "n", parts)
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        return rows.select("side", F.pmod(F.xxhash64("half", place), F.lit(indexes)).alias("number"), "word", "n")

    held, sought = dealt(held, part * F.col("parts") + F.col("other")), dealt(sought, F.col("other") * F.col("parts") + part)
    return held.groupBy("side", "number").cogroup(sought.groupBy("side", "number")).applyInPandas(
        _pairs, "word string, n long, near string, near_n long")


def _pairs(held: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
    """Index the words of one place and look up those sought there."""
    if held.empty or sought.empty:
        return pd.DataFrame(columns=["word", "n", "near", "near_n"])
    held, sought = held.drop_duplicates("word"), sought.drop_duplicates("word")
    sizes = sought["word"].str.len().to_numpy()
    # An index is read from right to left, so words are turned round to go the other way.
    turn, exact = (-1, sizes // 2) if held["side"].iloc[0] == "left" else (1, sizes - sizes // 2)
    index = WordIndex([word[::turn] for word in held["word"]])
    own, other = index.one_error([word[::turn] for word in sought["word"]], exact)
    word, near = sought["word"].to_numpy(object)[own], held["word"].to_numpy(object)[other]
    n, near_n = sought["n"].to_numpy()[own], held["n"].to_numpy()[other]
    # Words of one length find each other; a shorter one is only found.
    shorter = held["word"].str.len().to_numpy()[other] < sizes[own]
    return pd.DataFrame({"word": np.concatenate((word, near[shorter])), "n": np.concatenate((n, near_n[shorter])),
                         "near": np.concatenate((near, word[shorter])), "near_n": np.concatenate((near_n, n[shorter]))})


class WordIndex:
    """FM-index of different words, each behind a delimiter.

    Suffixes are ranked in sorted order, and those that begin alike are an interval of ranks. Putting
    a letter in front of an interval takes two counts of that letter. All searches go step by step
    together, as arrays of intervals.
    """

    def __init__(self, words: list[str]):
        letters, sizes = _letters(words)
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        text = np.zeros(len(letters) + len(words), np.int64)
        inside = np.ones(len(text), bool)
        inside[starts] = False
        self.alphabet, text[inside] = np.unique(letters, return_inverse=True)
        text[inside] += 1
        self.n, self.words = len(text), len(words)
        order = _suffix_order(text)
        self.before = text[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        self.counts = self.before[by_letter] * self.n + by_letter
        self.moved = np.empty(self.n, np.int64)
        self.moved[by_letter] = np.arange(self.n)
        # The delimiter sorts first, so the first ranks are those of whole words.
        self.word = np.searchsorted(starts, order[:len(words)])

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``letter`` in front."""
        return np.searchsorted(self.counts, letter * self.n + low), np.searchsorted(self.counts, letter * self.n + high)

    def one_error(self, sought: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the sought words, and of the held ones they become by replacing or dropping a letter.

        The last ``exact`` letters of each sought word stay as they are.
        """
        letters, sizes = _letters(sought)
        known = np.searchsorted(self.alphabet, letters)
        known = np.where(self.alphabet[np.minimum(known, len(self.alphabet) - 1)] == letters, known, len(self.alphabet)) + 1
        last, own = np.cumsum(sizes) - 1, np.arange(len(sought))
        same = own, np.zeros(len(own), np.int64), np.full(len(own), self.words)
        near, found, done = tuple(np.empty((3, 0), np.int64)), [], 0
        while len(same[0]) or len(near[0]):
            ended = sizes[near[0]] == done
            low, high = self.extend(0, near[1][ended], near[2][ended])
            place, rank = _ranges(low, high)
            found.append((near[0][ended][place], self.word[rank]))
            near, same = _where(~ended, near), _where(sizes[same[0]] > done, same)
            letter, open_ = known[last[same[0]] - done], _where(exact[same[0]] <= done, same)
            near = [near[0], *self.extend(known[last[near[0]] - done], near[1], near[2])]
            near = [np.concatenate(parts) for parts in zip(near, open_, self._replaced(open_, letter[exact[same[0]] <= done]))]
            same = same[0], *self.extend(letter, same[1], same[2])
            near, same = (_where(state[2] > state[1], state) for state in (near, same))
            done += 1
        own, other = np.unique(np.array([np.concatenate(parts) for parts in zip(*found)], np.int64).reshape(2, -1), axis=1) \
            if found else np.empty((2, 0), np.int64)
        return own, other

    def _replaced(self, states, letter: np.ndarray):
        """Each state with every letter in front that occurs there, but its own.

        Intervals reached by equally many letters are equal or disjoint, so each is split once and no
        word is looked at twice.
        """
        _, first, interval = np.unique(states[1], return_index=True, return_inverse=True)
        place, rank = _ranges(states[1][first], states[2][first])
        branch = place * (len(self.alphabet) + 1) + self.before[rank]
        order = np.argsort(branch, kind="stable")
        bounds = np.flatnonzero(np.diff(branch[order], prepend=-1))
        before, low = self.before[rank[order[bounds]]], self.moved[rank[order[bounds]]]
        high = low + np.diff(bounds, append=len(order))
        edges = np.searchsorted(place[order[bounds]], np.arange(len(first) + 1))
        state, branch = _ranges(edges[interval], edges[interval + 1])
        other = (before[branch] != letter[state]) & (before[branch] > 0)
        return states[0][state[other]], low[branch[other]], high[branch[other]]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and the number of each word's."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32), np.fromiter(map(len, words), np.int64, len(words))


def _where(chosen: np.ndarray, state) -> tuple[np.ndarray, ...]:
    return tuple(part[chosen] for part in state)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to before its ``high``, behind the place of their range."""
    sizes = high - low
    place = np.repeat(np.arange(len(low)), sizes)
    return place, np.arange(len(place)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the suffixes of ``text``, which goes on from its start, in sorted order."""
    bits = int(text.max()).bit_length()
    span = 62 // bits
    key = np.zeros(len(text), np.int64)
    for ahead in range(span):
        key = key << bits | np.roll(text, -ahead)
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        key, span = rank * len(text) + np.roll(rank, -span), span * 2
