"""A minimal perfect hash over 64-bit keys that finds fingerprints and values in plain arrays.

Each level maps the keys that are left to the bits of an array about one and a half times their number. A key alone on its
bit is placed there; the others go to the next level. A key's index is the number of bits set before its own. Keys that were
never given are told apart by their fingerprint.
"""

from __future__ import annotations

import numpy as np

from pricecast.llm.words import mixed

SPREAD = 1.5
LEVELS = 48


class LineIndex:
    def __init__(self, keys: np.ndarray, fingerprints: np.ndarray, **values: np.ndarray):
        """``keys`` must be distinct; ``values`` are arrays with an entry for each key."""
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left) and len(self.levels) < LEVELS:
            at = self._bits(left, len(self.levels), int(len(left) * SPREAD) + 1)
            alone = np.bincount(at, minlength=int(len(left) * SPREAD) + 1) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        if len(left):
            raise ValueError("keys must be distinct")
        self.ranks = [np.cumsum(level, dtype=np.int64) - 1 for level in self.levels]
        self.bases = np.cumsum([0, *(int(level.sum()) for level in self.levels)])
        place = self.places(keys)
        self.fingerprints = np.empty_like(fingerprints)
        self.fingerprints[place] = fingerprints
        self.values = {name: np.empty_like(x) for name, x in values.items()}
        for name, x in values.items():
            self.values[name][place] = x

    @staticmethod
    def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; some index or -1 for keys that were never given."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            at = self._bits(keys[left], k, len(level))
            placed = level[at]
            out[left[placed]] = self.bases[k] + self.ranks[k][at[placed]]
            left = left[~placed]
        return out

    def probe(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """The index of each key whose fingerprint is the stored one, else -1."""
        place = self.places(keys)
        if len(self.fingerprints):
            place[self.fingerprints[place] != fingerprints] = -1
        return place
