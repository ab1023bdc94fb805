"""A minimal perfect hash of 64-bit keys, as a cascade of bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the remaining keys into a bitmap of two bits per key and sets the bits hit by exactly one key.
Colliding keys fall through to the next level. A key's slot is its rank (the number of set bits before its own), so
``n`` keys map to exactly the slots 0 to ``n - 1``, using about 3.3 bits per key and 1.6 probes on average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tocsin.llm.ragged import lengths_to_bounds, splitmix64

WORD_DTYPE = np.dtype("<u8")
_BITS_PER_KEY = 2


def _bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    salt = splitmix64(np.array([level + 1], np.uint64))
    return (splitmix64(keys ^ salt) % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """The 64-bit bitmap ``words`` of all levels, each level's ``bounds``, and ``ranks`` (set bits before each word)."""

    words: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of_levels(words: np.ndarray, bounds: np.ndarray) -> PerfectHash:
        return PerfectHash(
            words, bounds.astype(np.int64), lengths_to_bounds(np.bitwise_count(words))
        )

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over distinct unsigned ``keys``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels: list[np.ndarray] = []
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            bit_indices = _bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(WORD_DTYPE))
            keys = keys[~is_unique[bit_indices]]
        return PerfectHash.of_levels(
            np.concatenate([np.empty(0, WORD_DTYPE), *levels]),
            lengths_to_bounds([*map(len, levels)]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            zip(self.bounds[:-1], self.bounds[1:], strict=True)
        ):
            bit_indices = _bit_index(keys[pending], level, stop - start)
            word_indices = start + bit_indices // 64
            mask = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
            found = self.words[word_indices] & mask != 0
            rank = self.ranks[word_indices] + np.bitwise_count(
                self.words[word_indices] & (mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            pending = pending[~found]
        return slots
