"""Word shingles and their MinHash half keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    ragged_ranges,
    to_struct_array,
)
from sensorloom.llm.words import split_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, halves array<bigint>"


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose ``words``-word shingle sets have a Jaccard index of at least ``percent``%.

    Each text gets ``halves`` half keys of ``hashes_per_half`` minhashes each, and every pair of
    half keys forms the key of one LSH table. The defaults give 325 tables from 78 minhashes, where
    independent bands would need 1950. A lower ``percent`` needs more or shorter half keys; see
    :meth:`miss_rate`.
    """

    words: int = 5
    percent: int = 75
    halves: int = 26
    hashes_per_half: int = 3

    def miss_rate(self) -> float:
        """Return the probability that two texts exactly at the threshold share no LSH bucket."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        p_mismatch = 1 - p_match
        return p_mismatch**self.halves + self.halves * p_match * p_mismatch ** (
            self.halves - 1
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text.

        A text shorter than the shingle size yields a single shingle, or none if it has no words.
        """
        words = split_words(texts).hashes()
        counts = np.maximum(words.lengths - self.words + 1, words.lengths > 0)
        pad_indices = np.repeat(words.offsets[1:], self.words - 1)
        padded = np.insert(words.values, pad_indices, 0)
        rolling_hashes = padded[: max(0, len(padded) - self.words + 1)].copy()
        for offset in range(1, self.words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        starts = ragged_ranges(
            words.offsets[:-1] + (self.words - 1) * np.arange(len(words)), counts
        )
        return _dedupe_row_values(
            starts.with_values(mix64(rolling_hashes[starts.values]))
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set size, a 128-bit digest of the set, and its half keys."""
        sets = self.shingle_sets(texts)
        digests = np.stack(
            [sets.sums(), sets.with_values(mix64(sets.values + GOLDEN_GAMMA)).sums()],
            axis=1,
        )
        is_nonempty = sets.lengths > 0
        halves = self._half_keys(sets.values, sets.offsets[:-1][is_nonempty])
        return to_struct_array(
            n_shingles=sets.lengths,
            digest=RaggedArray(
                digests.ravel(), 2 * np.arange(len(sets) + 1)
            ).to_binary(),
            halves=RaggedArray(
                halves.ravel(), self.halves * np.r_[0, is_nonempty.cumsum()]
            ).to_lists(),
        )

    def _half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the half keys of each shingle set.

        Shingle hashes are already random, so multiplying by an odd number permutes them well enough.
        """
        seeds = mix64(
            np.arange(1, self.halves * self.hashes_per_half + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        factors = (seeds.astype(np.uint32) | 1).reshape(
            self.hashes_per_half, self.halves
        )
        hashes32 = shingles.astype(np.uint32) | 1
        keys = np.tile(seeds[: self.halves], (len(starts), 1))
        for row in factors:
            minhashes = [
                np.minimum.reduceat(hashes32 * factor, starts) for factor in row
            ]
            keys = mix64(keys + np.stack(minhashes, axis=1))
        return keys.view(np.int64)


def _dedupe_row_values(rows: RaggedArray) -> RaggedArray:
    """Sort each row in place and return the rows with duplicate values removed."""
    for start, end in zip(rows.offsets[:-1].tolist(), rows.offsets[1:].tolist()):
        rows.values[start:end].sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = rows.values[1:] != rows.values[:-1]
    is_first[rows.offsets] = True
    return rows.where(is_first[:-1])
