"""Token store lookups by key return the same token IDs as the tokenizers library."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorloom.llm import tokenizer as tokenizer_module
from sensorloom.llm.perfect_hash import PerfectHash
from sensorloom.llm.queries import WORD_VOCABULARY_FILE, vocabulary_path
from sensorloom.llm.token_files import TokenStoreReader
from sensorloom.llm.token_store import get_storage_keys, read_tokens, write_token_store
from sensorloom.llm.tokenizer import DocumentTokenizer
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, to_row_counter
from tests.support import session

END_TOKEN_ID = 2
ROWS = [*((n * 7 % 60, random_text(n, 30)) for n in range(60)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(
        vocabulary_path(WORD_VOCABULARY_FILE), END_TOKEN_ID, by_word=True
    )


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY_FILE))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("tokens") / "a store")
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_store(
            documents(spark, ROWS), tokenizer, target, keys_per_index=10
        )
    assert len(manifest.shards) > 3 and len(manifest.indexes) > 3
    return target


@pytest.mark.parametrize("count", [1, 2, 63, 20_000])
def test_builds_minimal_perfect_hash(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(count))


@settings(deadline=None)
@given(texts=st.lists(st.text("aSs'Σİ1 \n ́.", max_size=12) | st.text(), max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_lists().to_pylist() == [library_ids(text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "MEMORY_BYTES", 100)
    for text in (random_text(seed, 50) for seed in range(3)):
        assert tokenizer.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_per_word_encoding_rejects_vocabulary_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        DocumentTokenizer(
            vocabulary_path("byte_bpe_50k.json"), END_TOKEN_ID, by_word=True
        )


def test_rows_round_trip_and_shards_store_raw_ids_in_order(spark, store, library_ids):
    rows = read_tokens(get_storage_keys(documents(spark, ROWS)), store).collect()
    rows.sort(key=lambda row: row.start)
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(
        (doc_id, tuple(library_ids(text))) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in ROWS[:-2]),
    ]
    assert [row.start for row in rows[1:]] == np.cumsum(
        [r.n_tokens for r in rows[:-1]]
    ).tolist()
    payload = b"".join(
        shard.read_bytes() for shard in sorted(Path(store).glob("shard-*"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token for row in rows for token in row.ids
    ]


def test_single_documents_can_be_read_without_spark(store, library_ids):
    reader = TokenStoreReader(store)
    assert reader.get(7).tolist() == library_ids(random_text(1, 30))
    assert reader.get(9008, copy=1).tolist() == library_ids("a row that comes twice")
    assert reader.get(None) is not None
    assert all(reader.get(unknown_id) is None for unknown_id in range(100, 400))


def test_unknown_keys_return_no_rows(spark, store):
    keys = spark.createDataFrame([(7,), (7,), (123,)], "doc_id bigint")
    assert to_row_counter(read_tokens(keys, store), "doc_id") == {(7,): 2}


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tokenizer, target):
    write_token_store(documents(spark, []), tokenizer, target)
    assert read_tokens(spark.range(3).toDF("doc_id"), target).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), tokenizer, target)
