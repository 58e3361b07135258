"""NumPy utilities for vectorized processing of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offset_buffer, data = column.buffers()
        if not len(column) or data is None:
            return cls(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        return cls(column.flatten().to_numpy(), list_offsets(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def merged(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate consecutive rows: output row ``i`` starts at input row ``row_offsets[i]``."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return to_list_array(pa.array(self.values), self.offsets)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary column holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_offsets(column: pa.Array) -> np.ndarray:
    """Return a list column's row offsets into its flattened values."""
    return lengths_to_offsets(pc.fill_null(column.value_lengths(), 0).to_numpy())


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Build one row of ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with total weight at most ``limit``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset from 0 through ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def prefix_sort_keys(rows: RaggedArray) -> np.ndarray:
    """Return integer keys that sort rows lexicographically by their first eight bytes."""
    prefixes = sliding_uint64(rows.values)[rows.offsets[:-1]]
    return (prefixes & _LOW_BYTE_MASKS[np.minimum(rows.lengths, 8)]).byteswap()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, deterministic across processes."""
    lanes = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail = ragged_ranges(np.ones_like(long_spans), (lengths[long_spans] - 1) // 8)
    span_indices = np.repeat(long_spans, tail.lengths)
    lane_starts = starts[span_indices] + 8 * tail.values
    content = (
        lanes[lane_starts]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - lane_starts, 8)]
    )
    hashes[long_spans] += tail.with_values(
        mix64(content + tail.values.view(np.uint64) * GOLDEN_GAMMA)
    ).sums()
    return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def pack_varints(rows: RaggedArray) -> pa.BinaryArray:
    """Encode rows of uint32 values as LEB128 varints (seven bits per byte, low bits first)."""
    remaining = rows.values.astype(np.uint32)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in (7, 14, 21, 28):
        sizes += remaining >= 1 << bits
    starts = lengths_to_offsets(sizes)
    packed = np.empty(starts[-1], np.uint8)
    write_offsets = starts[:-1]
    while len(remaining):
        has_more = remaining > 0x7F
        packed[write_offsets] = remaining.astype(np.uint8) | (
            has_more.view(np.uint8) << 7
        )
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        write_offsets = write_offsets[pending] + 1
    return RaggedArray(packed, starts[rows.offsets]).to_binary()


def unpack_varints(column: pa.Array) -> RaggedArray:
    """Decode a binary column produced by :func:`pack_varints`."""
    packed = RaggedArray.of_bytes(column)
    last_offsets = np.flatnonzero(packed.values <= 0x7F)
    values = packed.values[last_offsets].astype(np.int64)
    sizes = np.diff(last_offsets, prepend=-1)
    for lookback in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > lookback)
        values[pending] = (values[pending] << 7) | (
            packed.values[last_offsets[pending] - lookback] & 0x7F
        )
    return RaggedArray(values, np.searchsorted(last_offsets, packed.offsets))
