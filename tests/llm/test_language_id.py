"""The byte-level GRU computes correct gradients and classifies synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from sensorloom.llm.gru import PADDING, ByteGru
from sensorloom.llm.language_id import (
    LanguageIdTrainingConfig,
    identify_language,
    train_identifier,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    random_text,
    to_row_counter,
)

# The first two languages have identical letter frequencies and differ only in letter order.
LANGUAGES = {
    "fw": ("kal", "mio", "rus"),
    "bw": ("lak", "oim", "sur"),
    "el": ("κα", "λο", "μη"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, random_text(n, 40, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(30)
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "xx"),
        (2, "", "fw"),
    ]
    docs = documents(spark, rows + edge_cases, "lang string")
    return train_identifier(docs, LanguageIdTrainingConfig(steps=120))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(array.astype(np.float64) for array in ByteGru.initial(3, 2, rng))
    )
    windows = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = PADDING

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, np.arange(4)]
        return -np.log(label_probs)[windows != PADDING].mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_classifies_held_out_texts_using_all_bytes(spark, identifier):
    rows = [
        (n, random_text(n, 8, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in (70, 71)
    ]
    rows.append(
        (
            0,
            f"{random_text(1, 500, LANGUAGES['fw'])} {random_text(2, 900, LANGUAGES['bw'])}",
            "bw",
        )
    )
    predictions = identify_language(
        documents(spark, rows, "lang string"), identifier
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in predictions
    )
    assert predictions[-1].lang_probabilities["fw"] == pytest.approx(5 / 14, abs=0.06)


def test_labels_every_byte(identifier):
    fw_text = random_text(3, 40, LANGUAGES["fw"])
    el_text = random_text(4, 40, LANGUAGES["el"])
    labels = identifier.label_bytes(fw_text + el_text)
    assert len(labels) == len((fw_text + el_text).encode())
    assert labels[:200].count("fw") > 190 and labels[-200:].count("el") > 190


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = identify_language(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3")]), identifier
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_extra_columns(rows)
    undetermined = [
        (row.text, row.lang_score) for row in rows if row.lang_pred not in LANGUAGES
    ]
    assert undetermined == [(None, 0), ("", 0), (" \t\n ", 0), (None, 0), ("12 + 3", 0)]


def test_predicts_undetermined_with_empty_training_set(spark):
    untrained_model = train_identifier(documents(spark, [], "lang string"))
    predictions = identify_language(documents(spark, [(1, "word")]), untrained_model)
    assert to_row_counter(predictions, "lang_pred") == {("und",): 1}
    assert identify_language(documents(spark, []), untrained_model).collect() == []
