"""The language model has exact counts and normalized probabilities, and learns word order."""

from __future__ import annotations

import math
import pickle
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sensorloom.llm import language_model
from sensorloom.llm.language_model import (
    LanguageModelTrainingConfig,
    score_texts,
    train_language_model,
)
from sensorloom.llm.maxent import (
    BATCH_DAMPING,
    PRIOR_VISITS,
    RATE,
    MaxEnt,
    table_bits_for,
)
from sensorloom.llm.word_tree import WordTree
from sensorloom.llm.words import split_words
from sensorloom.llm.workers import prepare_workers
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    reference_tokenize,
)
from tests.support.session import settings

WORD_PAIRS = {"salt": "pepper", "bread": "butter", "rock": "roll", "give": "take"}


def make_skip_gram_text(seed: int) -> str:
    """Generate word pairs split by a random word, so only a skip-gram can predict the second."""
    rng = random.Random(seed)
    first_words = rng.choices(list(WORD_PAIRS), k=30)
    return " ".join(
        f"{word} link{rng.randrange(40)} {WORD_PAIRS[word]}" for word in first_words
    )


TRAINING_ROWS = [
    *((seed, make_skip_gram_text(seed)) for seed in range(400)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_ROWS),
        LanguageModelTrainingConfig(broadcast_bytes=900),
    )


def test_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(
        word for _, text in TRAINING_ROWS for word in [*reference_tokenize(text), None]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    rows = score_texts(
        documents(spark, [*EDGE_CASE_ROWS, (1, "SALT never seen")]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_extra_columns(rows)
    for row in rows:
        token_counts = [
            counts[token] for token in [*reference_tokenize(row.text), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(base_score) and -math.inf < row.score < 0


def test_next_word_probabilities_sum_to_one(model):
    maxent, lexicon = model.maxent, model.lexicon
    known_paths = [
        table["path"]
        for table in (lexicon.frequent.value.table, lexicon.rare.toArrow())
    ]
    leaf_paths = np.concatenate(
        [*known_paths, [maxent.tree.end_path, maxent.tree.unseen_path]]
    )
    assert len(set(leaf_paths)) == model.n_distinct + 1
    words = split_words(pa.array(["salt link5 next"] * len(leaf_paths)))
    log_probs = maxent.log10_probabilities(
        maxent.tokens(words, np.repeat(leaf_paths, 3))
    )
    assert (10 ** log_probs[2::4]).sum() == pytest.approx(1, abs=1e-4)


def test_untrained_model_matches_unigram_distribution():
    words_by_count = {1: 5_000, 2: 256, 3: 17, **dict.fromkeys(range(10, 400), 1)}
    tree = WordTree.of_counts(words_by_count, n_texts=7)
    counts = np.repeat(list(words_by_count), list(words_by_count.values()))
    paths = tree.paths(
        counts, np.concatenate([np.arange(n) for n in words_by_count.values()])
    )
    maxent = MaxEnt.untrained(tree, ((1,),), table_bits=4)
    tokens = maxent.tokens(split_words(pa.array(["word " * len(paths)])), paths)
    unigram_probs = np.append(counts, 7) / (counts.sum() + 7 + 1)
    assert 10 ** maxent.log10_probabilities(tokens) == pytest.approx(
        unigram_probs, rel=1e-4
    )


def test_leaf_paths_are_assigned_by_count_and_word_across_partitions(spark):
    frequencies = [1, 2, 15, 16, 127, 128, 254, 255, 256, 70_000]
    rows = [(f"{'éz'[n % 3 > 0]}{n}".encode(), frequencies[n % 10]) for n in range(200)]
    tree = WordTree.of_counts(dict.fromkeys(frequencies, 20), n_texts=1)
    counts = spark.createDataFrame(rows, "word binary, count bigint")
    prepare_workers(spark)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = (
            language_model._with_paths(counts, tree).orderBy("count", "word").collect()
        )
    expected = tree.paths(np.repeat(frequencies, 20), np.tile(np.arange(20), 10))
    assert [row.path for row in actual] == expected.tolist()


def test_weight_table_grows_with_corpus_size():
    assert (
        table_bits_for(10**6, 3) < table_bits_for(10**8, 3) < table_bits_for(10**10, 3)
    )


def test_rare_words_with_shared_prefix_predict_distinct_next_words(spark):
    common = " ".join(f"common{n}" for n in range(200))
    pairs = [f"samestart-first{n} samestart-second{n}" for n in range(20)]
    mismatched_pairs = [
        f"samestart-first{n} samestart-second{(n + 1) % 20}" for n in range(20)
    ]
    docs = documents(spark, enumerate([common, common, *pairs] * 60))
    model = train_language_model(docs, LanguageModelTrainingConfig(broadcast_bytes=0))
    scored = score_texts(
        documents(spark, enumerate([*pairs, *mismatched_pairs])), model
    )
    scores = np.array([row.score for row in sorted(scored.collect())])
    assert (scores[:20] > scores[20:] + 0.5).all()


def test_word_order_and_skip_grams_improve_held_out_score(spark, model):
    text = make_skip_gram_text(1_000)
    swapped = (
        text.replace("pepper", "-").replace("butter", "pepper").replace("-", "butter")
    )
    reversed_text = " ".join(reversed(text.split()))
    scored = score_texts(
        documents(spark, enumerate([text, swapped, reversed_text])), model
    )
    original_row, swapped_row, reversed_row = sorted(scored.collect())
    assert original_row.score > original_row.base_score + 0.5 * original_row.n_tokens
    assert original_row.score > swapped_row.score + 5 > reversed_row.score


def test_training_and_scoring_share_one_rare_word_lookup(spark):
    docs = documents(spark, TRAINING_ROWS[-60:])
    held_out = col("doc_id") % 3 == 0
    config = LanguageModelTrainingConfig(broadcast_bytes=900)
    lookup_fn = language_model.rare_occurrences
    with patch.object(
        language_model, "rare_occurrences", wraps=lookup_fn
    ) as lookup_spy:
        actual = score_texts(
            docs, train_language_model(docs, config, held_out=held_out)
        )
    expected = score_texts(docs, train_language_model(docs.where(~held_out), config))
    assert lookup_spy.call_count == 1
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_training_step_accumulates_updates_for_unique_and_repeated_rows():
    tree = WordTree.of_counts({5: 600}, n_texts=1)
    word_ids = np.random.default_rng(0).integers(600, size=3_000)
    optimized, reference = (
        MaxEnt.untrained(tree, ((1,), (1, 2)), table_bits=13) for _ in range(2)
    )
    words = split_words(pa.array([" ".join(map(str, word_ids))]))
    tokens = optimized.tokens(words, tree.paths(np.full(len(word_ids), 5), word_ids))
    optimized.learn(tokens)
    for level in reference._levels(tokens):
        rows = level.rows
        errors = level.odds / level.odds.sum(axis=1, keepdims=True)
        errors.flat[level.chosen] -= 1
        batch_visits = np.bincount(rows.ravel(), minlength=len(reference.visits))
        step_sizes = -RATE / (
            PRIOR_VISITS + reference.visits + BATCH_DAMPING * batch_visits
        )
        np.add.at(reference.weights, rows, step_sizes[rows, None] * errors)
        reference.visits += batch_visits
    assert (optimized.visits == reference.visits).all()
    np.testing.assert_allclose(optimized.weights, reference.weights, atol=1e-6)


def test_weights_are_cache_line_aligned_before_and_after_pickling():
    maxent = MaxEnt.untrained(
        WordTree.of_counts({1: 3}, n_texts=1), ((1,),), table_bits=20
    )
    for instance in (maxent, pickle.loads(pickle.dumps(maxent, protocol=5))):
        assert instance.weights.ctypes.data % 64 == 0


def test_unpickled_visit_counts_use_numpy_fast_path_dtype():
    maxent = MaxEnt.untrained(
        WordTree.of_counts({1: 3}, n_texts=1), ((1,),), table_bits=4
    )
    maxent.visits[:] = range(16)
    unpickled = pickle.loads(pickle.dumps(maxent, protocol=5))
    assert unpickled.visits.dtype is np.dtype(np.float64)
    assert unpickled.visits.tolist() == list(range(16))


def test_scores_texts_with_empty_training_set(spark):
    untrained_model = train_language_model(documents(spark, []))
    [row] = score_texts(documents(spark, [(1, "two words")]), untrained_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(
        -3 * math.log10(len(untrained_model.maxent.tree.masses))
    )
    assert score_texts(documents(spark, []), untrained_model).collect() == []
