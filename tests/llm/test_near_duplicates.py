"""Near-duplicate groups match a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from sensorloom.llm import near_duplicates
from sensorloom.llm.minhash import MinHashSimilarity
from sensorloom.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    random_text,
    to_row_counter,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def corpus() -> list[tuple]:
    rng, texts = random.Random(5), []
    for _ in range(40):
        words = random_text(2, 120).split()
        for position in rng.sample(range(120), rng.randint(1, 4)):
            words[position] = f"edit{rng.random()}"
        texts.append(" ".join(words))
    texts += [
        f"{random_text(3, 60)} {random_text(100 + size, size)}"
        for size in range(4, 40, 2)
    ]
    texts += [
        make_numbered_words("chain", start, start + 100) for start in range(0, 60, 10)
    ]
    texts += [make_numbered_words("at", 0, 104), make_numbered_words("at", 0, 79)]
    texts += [make_numbered_words("below", 0, 104), make_numbered_words("below", 0, 78)]
    texts += ["Few Words", "few\twords", "few words more", "a row without an id"]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force_components(rows: list[tuple]) -> Counter:
    tokenized = [reference_tokenize(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        component_id = min(member_ids, default=None)
        expected[doc_id, len(shingles), component_id, doc_id == component_id] += 1
    return expected


def find_components(spark, rows: list[tuple]) -> Counter:
    groups = near_duplicate_groups(documents(spark, rows))
    return to_row_counter(groups, "doc_id", "n_shingles", "component_id", "kept")


def test_groups_match_brute_force_reference(spark):
    assert find_components(spark, corpus()) == brute_force_components(corpus())


@pytest.mark.usefixtures("without_broadcasts")
def test_prefix_filter_alone_finds_all_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_COMPARISONS", 0)
    monkeypatch.setattr(near_duplicates, "LANE_ROWS", 4)
    assert find_components(spark, corpus()) == brute_force_components(corpus())


def test_false_negative_rate_at_threshold_is_negligible():
    assert MinHashSimilarity().miss_rate() < 2e-5
