"""A minimal perfect hash: numbers n known keys from 0 to n - 1 without storing them.

Keys are 64-bit hashes. Each level throws the keys left over into slots; a key
alone in its slot takes it, the others go on to the next level. A key's number is
the count of taken slots before its own. That takes a few bits for each key, and a
lookup looks at one slot for each level, whatever the number of keys.
"""

from __future__ import annotations

import io

import numpy as np

LEVELS = 40
SLOTS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, count: int) -> np.ndarray:
    """Where each key falls on a level: the usual mixing of 64-bit numbers."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(count)).astype(np.int64)


class PerfectHash:
    """``taken``: a bit for each slot, in words of 64; ``before``: the taken slots before each word;
    ``sizes``: the slots of each level."""

    def __init__(self, taken: np.ndarray, before: np.ndarray, sizes: np.ndarray):
        self.taken, self.before, self.sizes = taken, before, sizes

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct unsigned 64-bit keys."""
        levels, left = [], keys
        while len(left):
            if len(levels) == LEVELS:
                raise ValueError("the keys are not distinct")
            count = -(-SLOTS_PER_KEY * len(left) // 64) * 64
            slots = _slots(left, len(levels), count)
            alone = np.bincount(slots, minlength=count) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        flags = np.concatenate([np.zeros(0, dtype=bool), *levels])
        taken = np.packbits(flags, bitorder="little").view("<u8")
        counts = np.cumsum(np.bitwise_count(taken), dtype=np.int64)
        return cls(taken, np.concatenate([[0], counts[:-1]]).astype(np.int64), np.array([len(x) for x in levels], dtype=np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each known key's number; an unknown key gets -1 or the number of some known key."""
        found, open_, first = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, count in enumerate(self.sizes.tolist()):
            slot = first + _slots(keys[open_], level, count)
            word, bit = self.taken[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[slot >> 6] + below)[hit]
            open_, first = open_[~hit], first + count
        return found

    def arrays(self) -> list[np.ndarray]:
        """What :meth:`__init__` takes, to be stored."""
        return [self.taken, self.before, self.sizes]


def to_bytes(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after another in numpy's own format."""
    out = io.BytesIO()
    for array in arrays:
        np.save(out, array, allow_pickle=False)
    return out.getvalue()


def from_bytes(data: bytes) -> list[np.ndarray]:
    """The arrays that :func:`to_bytes` wrote."""
    source, arrays = io.BytesIO(data), []
    while source.tell() < len(data):
        arrays.append(np.load(source, allow_pickle=False))
    return arrays
