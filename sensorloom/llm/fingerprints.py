"""Fuzzy text fingerprints using context-triggered piecewise hashing (CTPH).

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(2006). A rolling hash of the last seven bytes determines piece boundaries, so an edit affects only
nearby boundaries. Each piece is hashed to one signature character. The fingerprint format is
``block size:signature:signature at twice the block size`` and is not compatible with other tools.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split, when

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64,
    hash_spans,
    mix64,
)
from sensorloom.llm.workers import make_text_udf

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
# Start with the smallest block size expected to yield at most TARGET_PIECES, then halve it while
# the text has fewer than MIN_PIECES. Never increase it: excess pieces come from repeated passages,
# and a larger block size would leave too few boundaries in the rest of the text.
MIN_PIECES, TARGET_PIECES = 12, 64

_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)
_NO_BOUNDARY_HASH = np.iinfo(np.uint32).max
_CHUNK_BYTES = 1 << 20
_ROLLING_HASH_CHUNK_BYTES = 1 << 15


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """Add a fingerprint column per ``output=input`` pair (default: ``fingerprint="text"``).

    Identical texts have identical fingerprints; null and empty texts produce ``3::``. Each piece
    adds one character, so a repeated passage that contains a boundary produces a long signature.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession, fingerprint_texts, "string", _CHUNK_BYTES
    )
    column_mapping = texts or {"fingerprint": "text"}
    return docs.withColumns(
        {name: fingerprint_udf(text_col) for name, text_col in column_mapping.items()}
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is ``1 - edit distance / max length`` for the signatures at the smallest common block
    size. Pieces are weighted equally regardless of length. Fingerprints with no common block size
    score 0.
    """
    left_size, left_fine, left_coarse = _parse_fingerprint(left)
    right_size, right_fine, right_coarse = _parse_fingerprint(right)
    return (
        when(left_size == right_size, _edit_similarity(left_fine, right_fine))
        .when(left_size * 2 == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size == right_size * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Compute fingerprints for a batch of texts."""
    text_bytes = RaggedArray.of_bytes(texts)
    hashes = _rolling_hashes(text_bytes)
    capacities = (MIN_BLOCK_SIZE * TARGET_PIECES) << np.arange(32)
    block_sizes = MIN_BLOCK_SIZE << np.searchsorted(capacities, text_bytes.lengths)
    while True:
        boundaries = _find_boundaries(hashes, block_sizes)
        needs_smaller_block = (boundaries.lengths < MIN_PIECES - 1) & (
            block_sizes > MIN_BLOCK_SIZE
        )
        if not needs_smaller_block.any():
            break
        block_sizes[needs_smaller_block] //= 2
    fine = _build_signatures(text_bytes, boundaries)
    coarse = _build_signatures(text_bytes, _find_boundaries(hashes, 2 * block_sizes))
    return pc.binary_join_element_wise(
        pa.array(block_sizes).cast(pa.string()), fine, coarse, ":"
    )


def _rolling_hashes(text_bytes: RaggedArray) -> RaggedArray:
    """Hash the window preceding each byte, using ``_NO_BOUNDARY_HASH`` for incomplete windows.

    The rolling state is the window read as a base-256 integer, which vectorizes across positions.
    Its bits are mixed so that hashes are uniformly distributed at every block size.
    """
    hashes = np.empty(len(text_bytes.values), np.uint32)
    window_hashes = hashes[WINDOW_BYTES:]
    states = sliding_uint64(text_bytes.values)[: len(window_hashes)]
    window_mask = np.uint64((1 << 8 * WINDOW_BYTES) - 1)
    for start in range(0, len(window_hashes), _ROLLING_HASH_CHUNK_BYTES):
        chunk = slice(start, start + _ROLLING_HASH_CHUNK_BYTES)
        window_hashes[chunk] = mix64(
            (states[chunk] & window_mask) + GOLDEN_GAMMA
        ) >> np.uint64(32)
    for position in range(WINDOW_BYTES):
        hashes[text_bytes.offsets[:-1][text_bytes.lengths > position] + position] = (
            _NO_BOUNDARY_HASH
        )
    return text_bytes.with_values(hashes)


def _find_boundaries(hashes: RaggedArray, block_sizes: np.ndarray) -> RaggedArray:
    """Find each text's piece boundaries, which are one block size apart on average."""
    thresholds = np.repeat(
        (_NO_BOUNDARY_HASH // block_sizes).astype(np.uint32), hashes.lengths
    )
    positions = np.flatnonzero(hashes.values < thresholds)
    return RaggedArray(positions, np.searchsorted(positions, hashes.offsets))


def _build_signatures(text_bytes: RaggedArray, boundaries: RaggedArray) -> pa.Array:
    text_ends = text_bytes.offsets[1:][text_bytes.lengths > 0]
    edges = np.sort(np.concatenate([[0], boundaries.values, text_ends]))
    symbols = _ALPHABET[
        mix64(hash_spans(text_bytes.values, edges[:-1], edges[1:])) >> np.uint64(58)
    ]
    return (
        RaggedArray(symbols, np.searchsorted(edges, text_bytes.offsets))
        .to_binary()
        .cast(pa.string())
    )


def _parse_fingerprint(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    parts = split(fingerprint, ":")
    return parts[0].cast("bigint"), parts[1], parts[2]


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
