"""Batch tokenization with a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sensorloom.llm.arrays import RaggedArray
from sensorloom.llm.words import split_words
from sensorloom.llm.workers import text_slices

# The word cache is cleared once its words and token ids exceed this size.
MEMORY_BYTES = 64 << 20

_ID_LIST_TYPE = pa.list_(pa.int32())
_TOKENIZER_CHUNK_BYTES = 1 << 16
_PROBE_TEXT = "Two  words,\tand\nmore: 42 ÉTÉ's "


class DocumentTokenizer:
    """Encodes each text as token ids followed by ``end_id``, adding no other special tokens.

    ``by_word`` encodes each distinct word once and caches the result, producing the same ids
    several times faster. It requires a tokenizer that discards whitespace and encodes each word
    independently.
    """

    def __init__(self, path: str, end_id: int, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        if by_word and self._encode_words(probe).to_lists() != self._encode_whole(
            probe
        ):
            raise ValueError(
                "this vocabulary encodes white space, so it cannot be used by word"
            )
        self.id_type = (
            "<u2" if max(end_id, *self._library.get_vocab().values()) < 2**16 else "<u4"
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text. Null or empty text encodes to just ``end_id``."""
        if self._by_word:
            ids = self._encode_words(texts)
        else:
            ids = RaggedArray.of_lists(self._encode_whole(texts))
        terminated_ids = np.insert(
            ids.values.astype(self.id_type), ids.offsets[1:], self._end_id
        )
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs a task on every core; a thread pool in each would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], _ID_LIST_TYPE)]
        for chunk in text_slices(texts, _TOKENIZER_CHUNK_BYTES):
            raw_texts = (
                texts[chunk]
                .cast(pa.binary())
                .fill_null(b"")
                .to_numpy(zero_copy_only=False)
            )
            strings = [raw_text.decode(errors="replace") for raw_text in raw_texts]
            encodings = self._library.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_chunks)

    def _encode_words(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._word_ids.nbytes > MEMORY_BYTES:
            self._forget()
        vocab, words = split_words(texts, fold_case=False).numbered()
        vocab_indices = pc.fill_null(
            pc.index_in(self._words, value_set=vocab), -1
        ).to_numpy()
        cache_indices = np.full(len(vocab), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        uncached_words = vocab.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_whole(uncached_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return RaggedArray.of_lists(
            self._word_ids.take(cache_indices).take(words.values)
        ).merged(words.offsets)
