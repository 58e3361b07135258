"""Byte-level BPE produces the same token IDs as tiktoken and decodes to the original bytes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorloom.llm import bpe
from sensorloom.llm.pretokens import SPLIT_PATTERN, split_pretokens
from tests.llm.support import EDGE_CASE_ROWS, documents

TEXT_FRAGMENTS = [*"'stremvld \n\t1!É  \x85\x1c世\U0001f642", "'re", "'ll", "  "]
TRICKY_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXT | st.text(max_size=10), max_size=4))
def test_pretokens_match_split_regex(texts):
    actual = split_pretokens(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert actual == [
        [m.encode() for m in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(word=st.text("aeinstthré世", min_size=1, max_size=40))
def test_merges_match_tiktoken(ranks, library_encoding, word):
    assert bpe.encode_word(word.encode(), ranks) == library_encoding.encode_ordinary(
        word
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_edge_case_rows_round_trip(spark, ranks, library_encoding, broadcast_bytes):
    encoded = bpe.encode(documents(spark, EDGE_CASE_ROWS), ranks, broadcast_bytes)
    rows = bpe.decode(encoded, ranks).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in rows
    ) == Counter(
        (doc_id, tuple(library_encoding.encode_ordinary(text or "")), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(np.frombuffer(row.id_bytes, "<u4").tolist() == row.ids for row in rows)


def test_unknown_ids_decode_to_null(spark, ranks):
    known_id = ranks[b"a"]
    id_lists = [[known_id, known_id], [known_id, 99_999], [None], [], None]
    rows = [(position, ids, "old") for position, ids in enumerate(id_lists)]
    encoded = spark.createDataFrame(
        rows, "position int, ids array<int>, decoded string"
    )
    decoded = bpe.decode(encoded, ranks).orderBy("position").collect()
    assert [row.decoded for row in decoded] == [b"aa", None, None, b"", b""]


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(documents(spark, []), {b"a": 0})
