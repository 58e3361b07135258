"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from sensorloom.llm.arrays import RaggedArray
from sensorloom.llm.words import Words

# The published split pattern of the byte-level BPE vocabularies, and its English contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_pretokens(texts: pa.Array) -> Words:
    """Split each text into the matches of :data:`SPLIT_PATTERN`, vectorized over the batch.

    The pattern splits wherever the character class changes, with two exceptions handled below.
    """
    raw = RaggedArray.of_bytes(texts)
    data = np.concatenate([raw.values, np.zeros(3, np.uint8)])
    classes = _byte_classes(data)[: len(raw.values)]
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[raw.offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1 : len(classes)] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is its own pre-token, unless it is a space,
    # which is prefixed to the word.
    is_whitespace = classes == _SPACE
    last_ws = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1 : len(classes)]
    )
    is_space = data[last_ws] == ord(" ")
    is_split[last_ws + 1] = ~is_space
    is_split[last_ws[is_space]] = True
    is_split[_character_starts(data, last_ws[~is_space])] = True

    # A contraction forms a single pre-token if its apostrophe starts a pre-token.
    apostrophes = np.flatnonzero(is_split & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for i in range(1, len(contraction)):
            starts = starts[
                (data[starts + i] == contraction[i]) & ~is_text_boundary[starts + i]
            ]
        is_split[starts + 1] = False
        is_split[starts + len(contraction)] = True

    boundaries = np.flatnonzero(is_split)
    return Words(
        RaggedArray(raw.values, boundaries), np.searchsorted(boundaries, raw.offsets)
    )


def _character_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Move each byte offset back to the first byte of its UTF-8 character."""
    for _ in range(3):
        offsets = offsets - (data[offsets] >> 6 == 0b10)
    return offsets


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte. ``data`` must end with three padding bytes."""
    table = _code_point_classes()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_points = (code_points << 6) | (data[starts + i] & 0x3F)
        char_classes = table.take(code_points, mode="clip")
        for i in range(width):
            classes[starts + i] = char_classes
    return classes


@cache
def _code_point_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{WSpace}+"),
    ):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = class_id
    return table
