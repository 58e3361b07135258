"""Split batches of texts into lowercase words.

Separators and case folding are ASCII-only, so both can be applied directly to UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from sensorloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """A batch of split texts: each word's bytes (``spellings``) and each text's word ``offsets``."""

    spellings: RaggedArray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Return one row of 64-bit word hashes per text. The result is cached."""
        return self._hashes

    @cached_property
    def _hashes(self) -> RaggedArray:
        word_bytes = self.spellings.values
        byte_offsets = self.spellings.offsets
        return RaggedArray(
            hash_spans(word_bytes, byte_offsets[:-1], byte_offsets[1:]), self.offsets
        )

    def numbered(self) -> tuple[pa.BinaryArray, RaggedArray]:
        """Dictionary-encode the words, returning the vocabulary and one row of indices per text."""
        encoded = self.spellings.to_binary().dictionary_encode()
        return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), self.offsets)

    def to_lists(self) -> pa.ListArray:
        """Return a list of words for each text."""
        return to_list_array(self.spellings.to_binary(), self.offsets)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = True
) -> Words:
    """Split texts into non-empty words on any of the ``separators``. Null texts have no words."""
    raw = RaggedArray.of_bytes(texts)
    text_bytes = raw.values.tobytes()
    word_byte_table = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(text_bytes.translate(word_byte_table), bool)

    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[raw.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    lowercase_table = bytes(range(256)).lower() if fold_case else None
    word_bytes = np.frombuffer(
        text_bytes.translate(lowercase_table, separators), np.uint8
    )
    return Words(
        RaggedArray(word_bytes, lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, raw.offsets),
    )
