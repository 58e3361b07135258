"""Positional posting lists for one index segment, with vectorized phrase matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sensorloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    pack_varints,
    ragged_ranges,
    chunk_by_weight,
    unpack_varints,
)

# Postings are encoded as term * _STRIDE + position, so they sort by term and then by position.
_STRIDE = 1 << 32
_SENTINEL = 1 << 62
_NO_TERM = -1
_CANDIDATES_PER_BATCH = 1 << 20


def build_postings(
    terms: np.ndarray, n_terms: int
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return each term's count and delta-encoded varint positions in a sequence of term ids."""
    counts = np.bincount(terms, minlength=n_terms)
    postings = np.sort(terms.astype(np.int64) * _STRIDE + np.arange(len(terms)))
    positions = RaggedArray(postings & (_STRIDE - 1), lengths_to_offsets(counts))
    deltas = np.diff(positions.values, prepend=0)
    starts = positions.offsets[:-1]
    deltas[starts] = positions.values[starts]
    return counts, pack_varints(positions.with_values(deltas))


@dataclass(frozen=True)
class Segment:
    """Sorted ``postings`` between two sentinels, and the start position of each document."""

    postings: np.ndarray
    document_starts: np.ndarray

    @classmethod
    def unpack(
        cls, terms: np.ndarray, packed: pa.Array, document_lengths: np.ndarray
    ) -> Segment:
        """Decode lists from :func:`build_postings`; ``terms`` holds their ascending term ids."""
        deltas = unpack_varints(packed)
        prefix_sums = lengths_to_offsets(deltas.values)
        bases = terms.astype(np.int64) * _STRIDE - prefix_sums[deltas.offsets[:-1]]
        postings = prefix_sums[1:] + np.repeat(bases, deltas.lengths)
        return cls(
            np.concatenate([[-_SENTINEL], postings, [_SENTINEL]]),
            lengths_to_offsets(document_lengths),
        )

    def bounds(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each term's posting list."""
        starts = np.searchsorted(self.postings, terms * _STRIDE)
        return starts, np.searchsorted(self.postings, (terms + 1) * _STRIDE) - starts

    def next_at(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one.

        If there is none, the result is past the end of all documents.
        """
        bases = terms * _STRIDE
        return self.postings[np.searchsorted(self.postings, bases + positions)] - bases

    def last_before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one, or a large negative value."""
        bases = terms * _STRIDE
        prev_idx = np.searchsorted(self.postings, bases + positions) - 1
        return self.postings[np.maximum(prev_idx, 0)] - bases

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each position."""
        return np.searchsorted(self.document_starts, positions, "right") - 1


@dataclass(frozen=True)
class Phrases:
    """A batch of query phrases, one per row.

    ``items`` holds the source item index, ``terms`` the padded term ids, and ``by_rarity`` the
    offsets of the terms within the phrase, rarest first.
    """

    items: np.ndarray
    terms: np.ndarray
    by_rarity: np.ndarray

    @classmethod
    def windows_of(cls, words: RaggedArray, window: int, rarity: np.ndarray) -> Phrases:
        """Build each item's n-grams of ``window`` words; ``rarity`` ranks terms, rarest lowest."""
        counts = np.maximum(words.lengths - window + 1, words.lengths > 0)
        starts = ragged_ranges(words.offsets[:-1], counts)
        items = starts.owners()
        terms = np.full((len(items), window), _NO_TERM, np.int32)
        for offset in range(window):
            has_term = words.lengths[items] > offset
            terms[has_term, offset] = words.values[starts.values[has_term] + offset]
        padded_ranks = np.append(rarity, len(rarity)).astype(np.int32)
        by_rarity = np.argsort(padded_ranks[terms], axis=1, kind="stable")
        return cls(items, terms, by_rarity.astype(np.min_scalar_type(-window)))

    def term_at(self, phrase_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the term id at the given offset in each of the given phrases."""
        return self.terms[phrase_ids, offsets].astype(np.int64)


def find_phrases(
    segment: Segment, phrases: Phrases, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the item, document, start and end of phrase matches, merging overlaps per item."""
    all_phrase_ids = np.arange(len(phrases.items))
    offsets, lengths = segment.bounds(
        phrases.term_at(all_phrase_ids, phrases.by_rarity[:, 0])
    )
    spans = [np.empty((2, 0), np.int64)]
    for chunk in chunk_by_weight(lengths, _CANDIDATES_PER_BATCH):
        anchors = segment.postings[
            ragged_ranges(offsets[chunk], lengths[chunk]).values
        ] & (_STRIDE - 1)
        phrase_ids = np.repeat(all_phrase_ids[chunk], lengths[chunk])
        phrase_ids, anchors = _intersect_postings(
            segment, phrases, phrase_ids, anchors, slop
        )
        phrase_ids, starts, ends = _extend_matches(
            segment, phrases, phrase_ids, anchors, slop
        )
        spans.append(
            _merge_overlapping_spans(
                phrases.items[phrase_ids] * _STRIDE + np.stack([starts, ends])
            )
        )

    (items, _), (starts, ends) = np.divmod(
        _merge_overlapping_spans(np.hstack(spans)), _STRIDE
    )
    documents = segment.document_at(starts)
    doc_starts = segment.document_starts[documents]
    return items, documents, starts - doc_starts, ends - doc_starts


def _intersect_postings(
    segment: Segment,
    phrases: Phrases,
    phrase_ids: np.ndarray,
    anchors: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep rarest-term positions where all other terms are within ``slop`` of their offsets."""
    for rank in range(1, phrases.terms.shape[1]):
        offsets = phrases.by_rarity[phrase_ids, rank]
        terms = phrases.term_at(phrase_ids, offsets)
        expected = anchors + offsets - phrases.by_rarity[phrase_ids, 0]
        matched = (terms == _NO_TERM) | (
            segment.next_at(terms, expected - slop) <= expected + slop
        )
        phrase_ids = phrase_ids[matched]
        anchors = anchors[matched]
    return phrase_ids, anchors


def _extend_matches(
    segment: Segment,
    phrases: Phrases,
    phrase_ids: np.ndarray,
    anchors: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shortest match around each anchor, if within ``slop`` and a single document."""
    lengths = (phrases.terms[phrase_ids] != _NO_TERM).sum(axis=1)
    offsets = phrases.by_rarity[phrase_ids, 0].astype(np.int64)
    starts, ends = anchors.copy(), anchors + 1
    for step in range(1, phrases.terms.shape[1]):
        left = np.flatnonzero(offsets >= step)
        right = np.flatnonzero(offsets + step < lengths)
        prev_terms = phrases.term_at(phrase_ids[left], offsets[left] - step)
        next_terms = phrases.term_at(phrase_ids[right], offsets[right] + step)
        starts[left] = segment.last_before(prev_terms, starts[left])
        ends[right] = np.minimum(segment.next_at(next_terms, ends[right]) + 1, _STRIDE)
    same_document = segment.document_at(starts) == segment.document_at(ends - 1)
    is_valid = same_document & (ends - starts <= lengths + slop)
    return phrase_ids[is_valid], starts[is_valid], ends[is_valid]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as one (start, end) pair per column."""
    starts, ends = spans[:, np.argsort(spans[0])]
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return np.stack([starts[is_group_start], max_ends[np.roll(is_group_start, -1)]])
