"""Test the batch helpers against plain Python on arbitrary input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    pack_varints,
    chunk_by_weight,
    unpack_varints,
)
from sensorloom.llm.lexicon import RARE, FrequentWords
from sensorloom.llm.words import split_words
from tests.llm.support import reference_tokenize

TEXTS = st.lists(st.none() | st.text("aB \t\né\x00", max_size=40), max_size=6)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_varints_round_trip(rows):
    packed = pack_varints(RaggedArray.of_lists(pa.array(rows, pa.list_(pa.int64()))))
    assert unpack_varints(packed).to_lists().to_pylist() == rows


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_on_sliced_array(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:])
    vocabulary, word_ids = words.numbered()
    actual = [
        [vocabulary[i].as_py().decode() for i in row]
        for row in word_ids.to_lists().to_pylist()
    ]
    assert actual == [reference_tokenize(text) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), separators=b"\n")
    vocabulary, word_ids = words.numbered()
    hashes = words.hashes().values
    assert len(set(hashes)) == len(set(zip(hashes, word_ids.values))) == len(vocabulary)


def test_chunk_by_weight_respects_limit_and_keeps_oversized_items():
    chunks = chunk_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_frequent_word_lookup_handles_hash_collisions(monkeypatch):
    for module in ("lexicon", "words"):
        monkeypatch.setattr(
            f"sensorloom.llm.{module}.hash_spans", lambda _, starts, __: starts * 0
        )
    frequent_words = FrequentWords(pa.record_batch({"word": [b"the", b"of"]}))
    row_indices = frequent_words.rows_of(split_words(pa.array(["of the rest", None])))
    assert row_indices.to_lists().to_pylist() == [[1, 0, RARE], []]


def test_frequent_word_lookup_distinguishes_words_with_same_eight_byte_prefix(
    monkeypatch,
):
    def hash_prefixes(data, starts, ends):
        return hash_spans(data, starts, np.minimum(ends, starts + 8))

    for module in ("lexicon", "words"):
        monkeypatch.setattr(f"sensorloom.llm.{module}.hash_spans", hash_prefixes)
    vocabulary = [b"a", b"measured", b"measuredly", b"humidifier", b"humidified"]
    frequent_words = FrequentWords(pa.record_batch({"word": vocabulary}))
    text = "a measuredly measures measured measured. humidified humidifies humidifier"
    row_indices = frequent_words.rows_of(split_words(pa.array([text])))
    assert row_indices.values.tolist() == [0, 2, RARE, 1, RARE, 4, RARE, 3]
