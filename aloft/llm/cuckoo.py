"""A cuckoo filter: a small set of 64-bit keys that answers "surely not" or "maybe", and can forget keys."""

from __future__ import annotations

import numpy as np

from aloft.llm.text import mix

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit tags. A key's tag lies in one of two buckets, each found from the other.

    An added key is always found. A key that was not added is found with a chance of about
    8 in 65536. Only keys that were added may be removed.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)
        self.last = np.uint64(len(self.cells) - 1)

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for ``keys`` keys at four fifths full, or up to twice as many."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(keys, 1) / (0.8 * SLOTS)))))
        return cls(np.zeros(buckets * SLOTS, np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tags = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & self.last
        return tags.astype(np.uint16), first, first ^ (mix(tags) & self.last)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, first, second = self._places(keys)
        return ((self.cells[first] == tags[:, None]) | (self.cells[second] == tags[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add the keys; false if one found no room, after which the filter must be built anew."""
        kick = 0
        for tag, first, second in zip(*(part.tolist() for part in self._places(keys))):
            for bucket in (first, second):
                if self._put(bucket, 0, tag):
                    break
            else:
                for _ in range(MAX_KICKS):
                    kick = (kick + 1) % SLOTS
                    tag, self.cells[bucket, kick] = int(self.cells[bucket, kick]), tag
                    bucket = int(np.uint64(bucket) ^ (mix(np.array([tag], np.uint64))[0] & self.last))
                    if self._put(bucket, 0, tag):
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for tag, first, second in zip(*(part.tolist() for part in self._places(keys))):
            self._put(first, tag, 0) or self._put(second, tag, 0)

    def _put(self, bucket: int, old: int, new: int) -> bool:
        """Replace one cell of a bucket that holds ``old``; false if there is none."""
        row = self.cells[bucket].tolist()
        if old not in row:
            return False
        self.cells[bucket, row.index(old)] = new
        return True
