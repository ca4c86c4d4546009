"""What the text operators share: their input columns, and words as numbers inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCK_BYTES = 1 << 20
#: A word's hash is the sum of its bytes, each times the odd weight of its place.
WEIGHTS = np.random.default_rng(3).integers(0, 1 << 63, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``content``, the text as UTF-8 bytes (null: empty); other columns are not read."""
    return docs.select(docs["doc_id"], F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("content"))


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that their bits look random."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def word_hashes(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """For each text, a 64-bit hash (uint64) of every run of anything but ASCII white space, in order.

    Short texts are hashed together and very long ones in blocks cut at white space, so an array
    has neither few bytes nor very many.
    """
    group, size = [], 0
    for text in texts:
        if len(text) > BLOCK_BYTES:
            yield from _group_hashes(group)
            group, size = [], 0
            yield _long_hashes(text)
            continue
        group.append(text)
        size += len(text)
        if size > BLOCK_BYTES:
            yield from _group_hashes(group)
            group, size = [], 0
    yield from _group_hashes(group)


def _group_hashes(texts: list[bytes]) -> list[np.ndarray]:
    starts, hashes = _block_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1])) if texts else []


def _long_hashes(text: bytes) -> np.ndarray:
    hashes, at = [], 0
    while at < len(text):
        cut = SPACE.search(text, at + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        hashes.append(_block_hashes(np.frombuffer(text, np.uint8, end - at, at))[1])
        at = end
    return np.concatenate(hashes)


def _block_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its hash."""
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    place = np.arange(len(codes), dtype=np.int32)
    place -= np.repeat(np.concatenate(([0], starts)).astype(np.int32), np.diff(starts, prepend=0, append=len(codes)))
    place &= len(WEIGHTS) - 1
    with np.errstate(over="ignore"):
        weighted = WEIGHTS[place]
        weighted *= np.where(space, np.uint16(0), codes + np.uint16(1))
        return starts, mix(np.add.reduceat(weighted, starts))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word hashes (uint64), from one pass over the words.

    The polynomial is taken modulo 2^64. Fewer words than ``length`` give no hash.
    """
    if length < 1 or len(words) < length:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        hashes, done, power = np.zeros(len(words) - length + 1, np.uint64), 0, words
        base, span = HASH_BASE, 1
        # Runs of a power of two words are joined from two halves; their sizes add up to length.
        while True:
            if length & span:
                hashes = hashes * base + power[done:done + len(hashes)]
                done += span
            if done == length:
                return mix(hashes)
            power = power[:-span] * base + power[span:]
            base, span = base * base, span * 2
