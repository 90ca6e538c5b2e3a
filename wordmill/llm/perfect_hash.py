"""A minimal perfect hash function: numbers every key of a fixed set from 0 without gaps."""

from __future__ import annotations

import numpy as np

_ROOM = 2  # bits in a level for each key that reaches it


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Slots of distinct whole numbers, in about six bits for each.

    Keys are hashed into the bits of a level. A bit that one key alone hits is set and belongs to
    it; keys that share a bit go on to the next level. A key's slot is the number of set bits before
    its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # words of 64 bits, and set bits before each
        before = 0
        while len(keys):
            size = 64 * (_ROOM * len(keys) // 64 + 1)
            places = _mixed(keys, len(self.levels)) % np.uint64(size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, before + np.cumsum(ones) - ones))
            before += int(ones.sum())
            keys = keys[~alone[places.astype(np.int64)]]
        self.size = before

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a number outside the set gets any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            places = _mixed(keys[open_], level) % np.uint64(64 * len(words))
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (before[word] + below)[hit]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found
