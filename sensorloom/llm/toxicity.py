"""Toxicity scoring with a bag-of-subwords classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017).
Character n-gram embeddings are summed per word, averaged per text and passed to a linear softmax
layer. Both layers are trained jointly. The model generalizes to unseen misspellings of an insult
because they share most of their n-grams with the known spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sensorloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    ragged_ranges,
)
from sensorloom.llm.corpus import pack_row_struct, unpack_row_struct
from sensorloom.llm.training import (
    Adam,
    SampleLimits,
    collect_sample,
    softmax,
    downsample_by_label,
)
from sensorloom.llm.words import NOT_ALPHANUMERIC, split_words
from sensorloom.llm.workers import make_text_udf, text_slices
from sensorloom.operators.joins import lookup_join

THRESHOLD = 0.7
NGRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 22

# Smooth the average with this many neutral words so one word cannot dominate a very short text.
_NEUTRAL_WORDS = 20
# Scale averages to a per-100-words rate so useful embeddings have roughly unit magnitude.
_PER_WORDS = 100
_SPELLING_CHUNK_BYTES = 1 << 15
_TRAINING_CHUNK_BYTES = 1 << 19
_SCORING_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. The ``sample`` is class-balanced if there are enough toxic rows.

    Feature selection keeps up to ``max_subwords`` n-grams whose association with toxic texts has a
    G-test statistic of at least ``min_evidence``. Insults make up only a few percent of words, so
    without this step noise from the other words dominates when labels are scarce.
    """

    sample: SampleLimits = SampleLimits(rows=4000, text_bytes=16 << 20)
    max_subwords: int = 2048
    min_evidence: float = 30.0
    dimensions: int = 8
    steps: int = 600
    batch_rows: int = 256
    rate: float = 0.02
    weight_decay: float = 2e-3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hash ``buckets``, their ``embeddings`` and the softmax parameters."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vocab, words = split_words(texts, NOT_ALPHANUMERIC).numbered()
        embedding_ids = _embedding_rows(subword_buckets(vocab), self.buckets)
        word_vectors = embedding_ids.with_values(
            self.embeddings[embedding_ids.values]
        ).sums()
        embedded_words = words.where((embedding_ids.lengths > 0)[words.values])
        vector_sums = embedded_words.with_values(
            word_vectors[embedded_words.values]
        ).sums()
        return softmax(
            (vector_sums * _word_weights(words)) @ self.weights + self.bias, axis=1
        )[:, 1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels, null ids, conflicting labels and empty texts are excluded. If there are no toxic
    examples, every score is close to 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    unanimous_label = when(F.min("toxic") == F.max("toxic"), F.min("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(unanimous_label.alias("label"))
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels, _ = downsample_by_label(
        matched_labels, "doc_id", config.sample.rows
    )
    examples = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    sample = collect_sample(examples, config.sample)
    model = fit_toxicity(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )
    del sample
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Texts with no words are scored as neutral."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    score_udf = make_text_udf(
        docs.sparkSession, score_batch, "double", _SCORING_CHUNK_BYTES
    )
    return docs.withColumn("toxicity", score_udf("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the original rows that score below ``threshold`` or have null or empty text."""
    scored = score_toxicity(
        pack_row_struct(docs).withColumn("text", col("row.text")), model
    )
    is_toxic = (col("toxicity") >= threshold) & (col("text") != "")
    return unpack_row_struct(scored.where(~coalesce(is_toxic, lit(False))))


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer on class-balanced mini-batches."""
    buckets = _select_informative_buckets(_count_subwords(texts, labels), config)
    bag_weights = np.zeros((len(texts), len(buckets)), np.float32)
    for chunk in text_slices(texts, _TRAINING_CHUNK_BYTES):
        bag_weights[chunk] = _embedding_bag_weights(texts[chunk], buckets)

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((len(buckets), config.dimensions))
    weights = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.array([2.0, -2.0])
    model = ToxicityModel(buckets, embeddings, weights, bias)
    if len(np.unique(labels)) < 2:
        return model

    optimizer = Adam([embeddings, weights, bias], config.rate, config.steps)
    sampling_probs = 0.5 / np.bincount(labels)[labels]
    for batch in rng.choice(
        len(labels), (config.steps, config.batch_rows), p=sampling_probs
    ):
        inputs = bag_weights[batch].astype(np.float64)
        hidden = inputs @ embeddings
        logit_grads = (
            softmax(hidden @ weights + bias, axis=1) - np.eye(2)[labels[batch]]
        ) / len(batch)
        optimizer.step(
            [
                inputs.T @ (logit_grads @ weights.T) + config.weight_decay * embeddings,
                hidden.T @ logit_grads + config.weight_decay * weights,
                logit_grads.sum(axis=0),
            ]
        )
    return model


def subword_buckets(words: pa.Array) -> RaggedArray:
    """Return the character n-gram hash buckets of each word, padded as ``<word>``."""
    padded_words = pc.binary_join_element_wise(b"<", words, b">", b"")
    buckets = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for chunk in text_slices(padded_words, _SPELLING_CHUNK_BYTES):
        raw = RaggedArray.of_bytes(padded_words[chunk])
        char_offsets = np.append(
            np.flatnonzero(raw.values >> 6 != 0b10), len(raw.values)
        )
        word_starts = np.searchsorted(char_offsets, raw.offsets)
        ngram_counts = np.maximum(np.diff(word_starts)[:, None] - NGRAM_SIZES + 1, 0)
        starts = ragged_ranges(
            np.repeat(word_starts[:-1], len(NGRAM_SIZES)), ngram_counts.ravel()
        ).values
        ends = starts + np.repeat(np.tile(NGRAM_SIZES, len(raw)), ngram_counts.ravel())
        hashes = hash_spans(raw.values, char_offsets[starts], char_offsets[ends])
        buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        counts.append(ngram_counts.sum(axis=1))
    return RaggedArray(
        np.concatenate(buckets), lengths_to_offsets(np.concatenate(counts))
    )


def _embedding_rows(subwords: RaggedArray, buckets: np.ndarray) -> RaggedArray:
    """Map each word's n-grams to embedding row indices, dropping those with no embedding."""
    known = subwords.where(np.isin(subwords.values, buckets, kind="table"))
    return known.with_values(np.searchsorted(buckets, known.values))


def _word_weights(words: RaggedArray) -> np.ndarray:
    return (_PER_WORDS / (words.lengths + _NEUTRAL_WORDS))[:, None]


def _count_subwords(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Count bucket occurrences per label, deduplicating words within each text."""
    bucket_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for chunk in text_slices(texts, _TRAINING_CHUNK_BYTES):
        vocab, words = split_words(texts[chunk], NOT_ALPHANUMERIC).numbered()
        subwords = subword_buckets(vocab)
        pair_keys = np.sort(words.owners() * len(subwords) + words.values)
        text_ids, word_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(subwords), 1)
        )
        for label, counts in enumerate(bucket_counts):
            doc_freqs = np.bincount(
                word_ids[labels[chunk][text_ids] == label], minlength=len(subwords)
            )
            np.add.at(
                counts,
                subwords.values,
                doc_freqs.astype(np.int32).repeat(subwords.lengths),
            )
    return bucket_counts


def _select_informative_buckets(
    counts: np.ndarray, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Return the sorted ids of the buckets most overrepresented in toxic texts, by G-test."""
    toxic_share = counts[1].sum() / max(counts.sum(), 1)
    candidates = np.flatnonzero(counts[1])
    overrepresented = candidates[
        counts[1, candidates] * (1 - toxic_share) > counts[0, candidates] * toxic_share
    ]
    observed = counts[:, overrepresented]
    expected = np.outer([1 - toxic_share, toxic_share], observed.sum(axis=0))
    g_scores = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    top_indices = np.argsort(-g_scores, kind="stable")[: config.max_subwords]
    return np.sort(
        overrepresented[top_indices[g_scores[top_indices] >= config.min_evidence]]
    )


def _embedding_bag_weights(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    """Return the weight of each embedding in each text's averaged vector."""
    vocab, words = split_words(texts, NOT_ALPHANUMERIC).numbered()
    embedding_ids = _embedding_rows(subword_buckets(vocab), buckets)
    lengths = embedding_ids.lengths[words.values]
    flat_ids = embedding_ids.values[
        ragged_ranges(embedding_ids.offsets[words.values], lengths).values
    ]
    bag_weights = np.zeros((len(words), len(buckets)), np.float32)
    np.add.at(bag_weights, (words.owners().repeat(lengths), flat_ids), 1)
    bag_weights *= _word_weights(words)
    return bag_weights
