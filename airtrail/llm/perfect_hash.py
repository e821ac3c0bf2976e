"""A minimal perfect hash of distinct 64-bit keys: n keys take the numbers 0 to n - 1.

Keys that meet no other key at their place of a bit array keep that place; the others go on
to the next, smaller array. A key's number is the count of taken places before its own. The
structure takes about four bits a key, and each key's number is found without comparing keys.
A key outside the set may get a number too, so users keep the keys by number and compare.
"""

from __future__ import annotations

import numpy as np

from airtrail.llm.bytehash import BASE, mix

SPARE = 1.5  # places per key


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        self.levels: list[np.ndarray] = []
        while len(keys):
            places = self._places(keys, len(self.levels), int(len(keys) * SPARE) + 1)
            held = np.bincount(places, minlength=int(len(keys) * SPARE) + 1)
            self.levels.append(held == 1)
            keys = keys[held[places] > 1]
        self._number()

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        shift = np.uint64((level + 1) * BASE % (1 << 64))
        return (mix(keys + shift) % np.uint64(size)).astype(np.int64)

    def _number(self) -> None:
        taken = np.cumsum([0] + [int(level.sum()) for level in self.levels])
        self._before = [first + np.cumsum(level, dtype=np.int32) - 1 for first, level in zip(taken, self.levels)]

    def __getstate__(self) -> list[tuple[int, np.ndarray]]:
        return [(len(level), np.packbits(level)) for level in self.levels]

    def __setstate__(self, state: list[tuple[int, np.ndarray]]) -> None:
        self.levels = [np.unpackbits(packed, count=size).astype(bool) for size, packed in state]
        self._number()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some of the keys outside the set."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for k, (level, before) in enumerate(zip(self.levels, self._before)):
            places = self._places(keys[rest], k, len(level))
            hit = level[places]
            found[rest[hit]] = before[places[hit]]
            rest = rest[~hit]
        return found
