"""Index-based contamination search matches a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sensorloom.llm.decontamination import (
    measure_contamination,
    measure_contamination_from_index,
)
from sensorloom.llm.phrase_index import build_index
from sensorloom.runtime.scratch import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_tokenize,
    random_text,
    to_row_counter,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def reference_sliding_window_matches(
    rows: list[tuple], items: list[tuple], window_size: int
) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = reference_tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = reference_tokenize(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(matched_ids)),
            bool(hit_positions),
        ] += 1
    return expected


@pytest.mark.usefixtures("without_broadcasts")
def test_hits_match_sliding_window_reference(spark):
    rng = random.Random(2)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "B, ", "é-"], [4, 3, 1], k=n_words))

    rows = [*((n, make_text(rng.randint(0, 60))) for n in range(150)), *EDGE_CASE_ROWS]
    items = [(n, make_text(rng.randint(6, 25))) for n in range(20)]
    items += [
        (20, random_text(1, 40_000)[-200:]),
        (21, "ONE"),
        (21, "twice"),
        (None, "without an"),
    ]
    items += [(22, None), (23, "..."), (24, "twice a row"), (25, "absent a"), items[0]]
    result = measure_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert to_row_counter(result, *columns) == reference_sliding_window_matches(
        rows, items, 10
    )


def test_index_supports_exact_and_proximity_search(spark):
    texts = ["x red fox runs", "red sly fox runs", "red a fox b c runs"]
    texts += ["fox red runs red", "fox runs"]
    index = materialize_to_parquet(
        build_index(documents(spark, enumerate(texts)).coalesce(1))
    )

    def find_spans(items: list[tuple], slop: int) -> dict:
        result = measure_contamination_from_index(
            index, spark.createDataFrame(items, ITEMS_SCHEMA), slop=slop
        )
        return {
            row.doc_id: row.matches[0][:2]
            for row in result.where("contaminated").collect()
        }

    assert find_spans([(1, "Red fox runs")], slop=0) == {0: (1, 4)}
    assert find_spans([(1, "Red fox runs")], slop=2) == {0: (1, 4), 1: (0, 4)}
    assert find_spans([], slop=0) == {}
