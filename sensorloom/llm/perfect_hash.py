"""A minimal perfect hash function, which maps n known keys to the indices 0 to n - 1.

The construction follows Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Keys are hashed into a bit array: those that do not collide set their bit, and the
rest are rehashed into a smaller array. A key's index is its rank, the count of set bits before its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sensorloom.llm.arrays import mix64, lengths_to_offsets

ABSENT = -1

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash(NamedTuple):
    """All levels' ``bits`` packed into 64-bit words, the rank at each word, and the level offsets.

    A key is a row of two unsigned 64-bit integers, the halves of a 128-bit digest.
    """

    bits: np.ndarray
    ranks: np.ndarray
    level_edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for distinct keys, using about seven bits per key."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        flags = np.concatenate([np.empty(0, bool), *levels])
        bits = np.packbits(flags, bitorder="little").view("<u8")
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            bits, lengths_to_offsets(np.bitwise_count(bits)), lengths_to_offsets(sizes)
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's index, in under two probes on average.

        A key outside the original key set maps to :data:`ABSENT` or to an arbitrary key's index.
        """
        indices = np.full(len(keys), ABSENT)
        unresolved = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(self.level_edges, np.diff(self.level_edges))
        ):
            if not len(unresolved):
                break
            word, bit = np.divmod(
                start + _bit_positions(keys[unresolved], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & mask != 0
            rank = self.ranks[word] + np.bitwise_count(
                self.bits[word] & (mask - np.uint64(1))
            )
            indices[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return indices


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)
