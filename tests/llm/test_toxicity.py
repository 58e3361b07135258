"""The toxicity model detects insults, including misspelled ones, in held-out texts."""

from __future__ import annotations

import pyarrow as pa
import pytest

from sensorloom.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from sensorloom.llm.training import SampleLimits, collect_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    random_text,
)

# Mild insults used as synthetic test data.
INSULTS = ("blockhead", "nincompoop", "dunderhead")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{random_text(seed, 30)} {insult}, {random_text(-seed, 30)} {insult}!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, INSULTS[n % 3]) if n < 45 else random_text(n, 60)
        for n in range(200)
    ]
    labels = [(n, int(n < 45)) for n in range(200)]
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9004, None),
        (9008, 0),
        (9008, 1),
        (50, 0),
        (777, 1),
    ]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return train_toxicity(
        docs, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_separates_toxic_and_clean_held_out_texts(model):
    toxic_scores = model.scores(
        pa.array([make_toxic_text(n, INSULTS[n % 3]) for n in range(300, 350)])
    )
    clean_scores = model.scores(pa.array([random_text(n, 60) for n in range(400, 450)]))
    assert toxic_scores.min() >= THRESHOLD > 0.3 > clean_scores.max()


def test_detects_unseen_misspellings(model):
    misspellings = ["BLOCKHEADD", "nincompooop", "dunderheads"]
    assert (
        model.scores(
            pa.array([make_toxic_text(500, word) for word in misspellings])
        ).min()
        >= THRESHOLD
    )


def test_detects_toxicity_at_end_of_long_text(model):
    assert (
        model.scores(pa.array([random_text(7, 50_000) + " blockhead" * 2_000]))
        >= THRESHOLD
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, make_toxic_text(600, "blockhead"))])
    scored = score_toxicity(
        docs.withColumnRenamed("doc_id", "toxicity"), model
    ).collect()
    assert preserves_extra_columns(scored) and all(
        0 < row.toxicity < 1 for row in scored
    )
    filtered = drop_toxic(docs, model)
    assert (
        filtered.columns == docs.columns and filtered.collect() == docs.collect()[:-1]
    )


def test_predicts_non_toxic_with_empty_training_set(spark):
    untrained_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert untrained_model.scores(pa.array(["blockhead", None])).max() < 0.1


def test_sample_respects_row_and_byte_limits(spark):
    rows = [(random_text(n, 20), n % 10 == 0) for n in range(600)] + [
        ("same", False)
    ] * 300
    df = spark.createDataFrame(rows, "text string, label boolean")
    sample = collect_sample(df, SampleLimits(rows=80, text_bytes=5_000))
    assert (
        len(sample) <= 80
        and sum(len(text) for text in sample["text"].to_pylist()) <= 5_000
    )
    assert min(sample["label"].to_pylist().count(label) for label in (True, False)) > 10
