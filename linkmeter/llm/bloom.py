"""Log-frequency Bloom filter (Talbot and Osborne, ACL 2007) with independently built shards.

Each count is quantized to one of a geometric series of levels, and its key is inserted once per
level up to and including that one. A lookup probes the levels in order until one is missing.
The error is one-sided: a level can only be overestimated, with geometrically decreasing probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from linkmeter.llm.batches import splitmix64


@dataclass(frozen=True)
class LogFrequencyCode:
    """Bloom filter codec for counts. Ten bits and seven probes per (key, level) event give 0.8% false positives."""

    base: float = 1.5
    bits_per_event: int = 10
    probes: int = 7

    def _level_starts(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**63, self.base) + 2))
        )

    def _positions(
        self, hashes: np.ndarray, probe: int, n_bits: np.ndarray | np.uint64
    ) -> np.ndarray:
        """Compute bit positions within a shard by double hashing, using each hash's upper 32 bits as the stride."""
        return (
            ((hashes + np.uint64(probe) * (hashes >> 32 | 1)) & 0xFFFFFFFF) * n_bits
            >> 32
        ).view(np.int64)

    def _events(self, keys: np.ndarray, level: int) -> np.ndarray:
        return splitmix64(keys ^ splitmix64(np.array([level], np.uint64)))

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build one shard, sized for the given keys so the false positive rate is independent of the corpus."""
        levels = np.searchsorted(self._level_starts(), counts, "right")
        bits = np.zeros(64 * (1 + int(levels.sum()) * self.bits_per_event // 64), bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            hashes = self._events(keys, level)
            for probe in range(self.probes):
                bits[self._positions(hashes, probe, np.uint64(len(bits)))] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def read(
        self, keys: np.ndarray, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the midpoint count of each key's level, or 0 if the key is absent.

        The shard for key ``i`` starts at ``offsets[i]`` in ``data``.
        """
        level_starts = self._level_starts()
        n_bits = sizes.astype(np.uint64) * 8
        counts = np.zeros(len(keys))
        active_indices = np.flatnonzero(sizes)
        for level in range(1, len(level_starts)):
            hashes = self._events(keys[active_indices], level)
            for probe in range(self.probes):
                positions = self._positions(hashes, probe, n_bits[active_indices])
                is_set = (
                    data[offsets[active_indices] + (positions >> 3)] >> (positions & 7)
                    & 1
                ).astype(bool)
                active_indices = active_indices[is_set]
                hashes = hashes[is_set]
            if not len(active_indices):
                break
            counts[active_indices] = (
                level_starts[level - 1] + level_starts[level] - 1
            ) / 2
        return counts
