"""Fixtures for the text operator tests."""

from __future__ import annotations

import pytest
import tiktoken

from sensorloom.llm.bpe import load_ranks
from sensorloom.llm.pretokens import SPLIT_PATTERN
from sensorloom.llm.queries import BYTE_RANKS_FILE, vocabulary_path


@pytest.fixture(scope="session")
def ranks():
    return load_ranks(vocabulary_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="session")
def library_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
