"""Score texts with a language model trained on the whole corpus.

Every word is predicted from its context (:mod:`sensorloom.llm.maxent`), with its exact count as the
prior. A text is lowercased, split on whitespace and terminated by one end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from sensorloom.llm.arrays import RaggedArray, lengths_to_offsets, to_struct_array
from sensorloom.llm.corpus import (
    ROW_KEY,
    pack_row_struct,
    select_with_row_key,
    unpack_row_struct,
)
from sensorloom.llm.lexicon import (
    FREQUENT_WORDS_BYTES,
    LOOKUP_CHUNK_BYTES,
    RARE,
    FrequentWords,
    SplitLexicon,
    count_words,
    rare_occurrences,
    split_lexicon,
)
from sensorloom.llm.maxent import PRIOR_VISITS, MaxEnt, Template, table_bits_for
from sensorloom.llm.word_tree import WIDTH, WordTree
from sensorloom.llm.words import Words, split_words
from sensorloom.llm.workers import iter_releasing_memory, text_slices
from sensorloom.operators.joins import broadcast_if_small, join_null_safe
from sensorloom.runtime.scratch import checkpoint, staged, materialize_to_parquet

_SCORE_SUMS_SCHEMA = "n_tokens bigint, n_known bigint, base double, model double"
_RARE_COLUMNS = ("position", "count", "path")
_BLOCK_SCHEMA = "first bigint, cells binary"
# Transfer weight updates in blocks so that no process holds several copies of the weight table.
_BLOCK_ROWS, _COLLECTED_ROWS = 1 << 10, 1 << 18


@dataclass(frozen=True)
class LanguageModelTrainingConfig:
    """Model hyperparameters and the number of ``phases`` the single training epoch is split into.

    The default features are the previous word, the previous two words, and the word two back (a
    skip-gram). They are hashed to ``2 ** table_bits`` rows of 64 bytes; by default the table size
    scales with the corpus.
    """

    templates: tuple[Template, ...] = ((1,), (1, 2), (2,))
    table_bits: int | None = None
    phases: int = 2
    broadcast_bytes: int = FREQUENT_WORDS_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A trained context model, each word's count and tree path, and training corpus totals.

    The ``rare_words`` of the training ``corpus`` are retained for reuse when scoring that corpus.
    """

    maxent: MaxEnt
    lexicon: SplitLexicon
    n_texts: int
    n_tokens: int
    n_distinct: int
    corpus: DataFrame
    rare_words: DataFrame


def train_language_model(
    docs: DataFrame,
    config: LanguageModelTrainingConfig = LanguageModelTrainingConfig(),
    *,
    held_out: Column | None = None,
) -> LanguageModel:
    """Train on every row that is not ``held_out``, including duplicate rows.

    Word counts are exact. The weights depend slightly on how the rows are partitioned. With no
    training rows, an unseen word and the end-of-text token are equally likely.
    """
    train_docs = docs if held_out is None else docs.where(~held_out)
    n_texts = train_docs.count()
    with staged(count_words(train_docs, split_words)) as counts:
        words_by_count = dict(counts.groupBy("count").agg(F.count("*")).collect())
        tree = WordTree.of_counts(words_by_count, n_texts)
        lexicon = split_lexicon(
            materialize_to_parquet(_with_paths(counts, tree)), config.broadcast_bytes
        )
    n_tokens = n_texts + sum(
        count * n_words for count, n_words in words_by_count.items()
    )
    n_distinct = min(n_texts, 1) + sum(words_by_count.values())

    table_bits = config.table_bits or table_bits_for(n_tokens, len(config.templates))
    maxent = MaxEnt.untrained(tree, config.templates, table_bits)
    rare_words = _rare_words(docs, lexicon)
    texts = join_null_safe(
        select_with_row_key(train_docs, "text"), rare_words, ROW_KEY, "left"
    )
    phase_col = pmod("text_hash", lit(config.phases))
    for phase in range(config.phases):
        _train_phase(
            texts.where(phase_col == phase).select("text", *_RARE_COLUMNS),
            lexicon,
            maxent,
        )
    maxent.shrink()
    return LanguageModel(
        maxent, lexicon, n_texts, n_tokens, n_distinct, docs, rare_words
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``n_tokens``, ``n_known``, ``base_score`` and ``score`` columns.

    ``score`` is the model's log10 probability of the text, treating unseen words as if seen once.
    ``base_score`` is the log10 probability under a baseline unigram model with add-one smoothing.
    A null or empty text is scored as a single end-of-text token.
    """
    rare_words = (
        model.rare_words if docs is model.corpus else _rare_words(docs, model.lexicon)
    )
    joined = join_null_safe(pack_row_struct(docs), rare_words, ROW_KEY, "left")
    sums = col("sums")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return unpack_row_struct(
        joined.withColumn("sums", _score_sums(docs, model)),
        n_tokens=sums["n_tokens"],
        n_known=sums["n_known"],
        base_score=sums["base"] - sums["n_tokens"] * log_total,
        score=sums["model"],
    )


def _with_paths(counts: DataFrame, tree: WordTree) -> DataFrame:
    """Add the ``path`` to each word's leaf. Leaves are ordered by count, then word."""
    # Spark sorts fastest when the first key's leading bytes differ, but most words share a low count.
    low_count_key = concat(unhex(F.hex("count")), "word")
    sort_prefix = when(col("count") < 0xFF, low_count_key).otherwise(lit(b"\xff"))
    partitioned = counts.repartitionByRange("count", "word").withColumn(
        "lead", sort_prefix
    )
    ordered = partitioned.sortWithinPartitions("lead", "count", "word").drop("lead")
    id_columns = {"part": spark_partition_id(), "id": monotonically_increasing_id()}
    indexed = checkpoint(ordered.withColumns(id_columns))
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    _, first_ids, sizes = np.array(partition_stats, np.int64).reshape(-1, 3).T

    def ids_to_paths(column: pa.Array) -> pa.Array:
        ids = column.to_numpy()
        partition = np.searchsorted(first_ids, ids, "right") - 1
        return pa.array(
            tree.paths_in_order(
                lengths_to_offsets(sizes)[partition] + ids - first_ids[partition]
            )
        )

    return indexed.select(
        "word", "count", arrow_udf(ids_to_paths, "bigint")("id").alias("path")
    )


def _rare_words(docs: DataFrame, lexicon: SplitLexicon) -> DataFrame:
    """Collect parallel position, count and path arrays of the non-broadcast words per row key."""
    occurrences = collect_set(struct(*_RARE_COLUMNS)).alias("uses")
    grouped = (
        rare_occurrences(docs, split_words, lexicon).groupBy(*ROW_KEY).agg(occurrences)
    )
    arrays = grouped.select(
        *ROW_KEY, *(col("uses")[name].alias(name) for name in _RARE_COLUMNS)
    )
    return broadcast_if_small(checkpoint(arrays))


def _lookup_words(
    batches: Iterator[pa.RecordBatch], frequent: FrequentWords, **defaults: int
) -> Iterator[tuple[Words, list[np.ndarray]]]:
    """Yield the words and the requested lexicon columns for each chunk of texts.

    The texts must already be joined with their rare words. ``defaults`` maps each requested column
    to its value for out-of-vocabulary words.
    """

    def lookup_column(name: str) -> np.ndarray:
        frequent_values = frequent.table[name].to_numpy()
        values = (
            frequent_values.take(rows)
            if len(frequent_values)
            else np.empty(len(rows), np.int64)
        )
        values[rows == RARE] = defaults[name]
        values[rare_indices] = RaggedArray.of_lists(texts[name]).values
        return values

    for batch in iter_releasing_memory(batches):
        for chunk in text_slices(batch["text"], LOOKUP_CHUNK_BYTES):
            texts = batch[chunk]
            words = split_words(texts["text"])
            positions = RaggedArray.of_lists(texts["position"])
            rows = frequent.rows_of(words).values
            rare_indices = words.offsets[positions.owners()] + positions.values
            yield words, [lookup_column(name) for name in defaults]


def _train_phase(texts: DataFrame, lexicon: SplitLexicon, maxent: MaxEnt) -> None:
    """Run gradient descent on each core from the current weights, then merge the updates in place.

    Each update is weighted by its visit count, so updates to a rare feature are effectively summed
    and updates to a frequent one are averaged.
    """
    sc = texts.sparkSession.sparkContext
    frequent = lexicon.frequent
    broadcast_model = sc.broadcast(maxent)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = broadcast_model.value
        local = replace(initial, visits=initial.visits.copy())
        for words, [paths] in _lookup_words(
            batches, frequent.value, path=local.tree.unseen_path
        ):
            local.learn(local.tokens(words, paths))
        for first in range(0, len(local.visits), _BLOCK_ROWS):
            rows = slice(first, first + _BLOCK_ROWS)
            smoothed_visits = PRIOR_VISITS + local.visits[rows, None]
            updates = (local.weights[rows] - initial.weights[rows]) * smoothed_visits
            yield _block(
                first,
                np.column_stack([local.visits[rows] - initial.visits[rows], updates]),
            )

    update_blocks = texts.coalesce(sc.defaultParallelism).mapInArrow(
        train_partition, _BLOCK_SCHEMA
    )
    sorted_blocks = update_blocks.repartition("first").sortWithinPartitions("first")
    with staged(sorted_blocks.mapInArrow(_sum_blocks, _BLOCK_SCHEMA)) as block_sums:
        for start in range(0, len(maxent.visits), _COLLECTED_ROWS):
            chunk = block_sums.where(
                col("first").between(start, start + _COLLECTED_ROWS - 1)
            )
            for first, cells in _decode_blocks(chunk.toArrow().to_batches()):
                rows = slice(first, first + len(cells))
                maxent.visits[rows] += cells[:, 0]
                maxent.weights[rows] += cells[:, 1:] / (
                    PRIOR_VISITS + maxent.visits[rows, None]
                )
    broadcast_model.destroy()


def _block(first: int, cells: np.ndarray) -> pa.RecordBatch:
    """Encode rows starting at ``first`` as one record: per row, new visits, then weight updates."""
    return pa.record_batch(
        {"first": [first], "cells": [cells.astype(np.float32).tobytes()]}
    )


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for first, cells in zip(batch["first"].to_pylist(), batch["cells"]):
            yield first, np.frombuffer(cells.as_buffer(), np.float32).reshape(
                -1, 1 + WIDTH
            )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum consecutive blocks that start at the same row."""
    for first, blocks in groupby(
        _decode_blocks(iter_releasing_memory(batches)), itemgetter(0)
    ):
        yield _block(first, sum(cells.astype(np.float64) for _, cells in blocks))


def _score_sums(docs: DataFrame, model: LanguageModel) -> Column:
    """Return a struct column with each text's token counts and summed log-probabilities."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.maxent)
    frequent = model.lexicon.frequent
    n_end_tokens = model.n_texts

    def score_batches(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        maxent = broadcast_model.value
        batches = map(pa.RecordBatch.from_struct_array, struct_arrays)
        chunks = _lookup_words(
            batches, frequent.value, count=0, path=maxent.tree.unseen_path
        )
        for words, [counts, paths] in chunks:
            tokens = maxent.tokens(words, paths)
            word_counts = RaggedArray(counts, words.offsets)
            yield to_struct_array(
                n_tokens=tokens.hashes.lengths,
                n_known=word_counts.where(counts > 0).lengths + (n_end_tokens > 0),
                base=word_counts.with_values(np.log10(counts + 1)).sums()
                + math.log10(n_end_tokens + 1),
                model=tokens.hashes.with_values(
                    maxent.log10_probabilities(tokens)
                ).sums(),
            )

    return arrow_udf(score_batches, _SCORE_SUMS_SCHEMA)(
        struct(col("row.text").alias("text"), *_RARE_COLUMNS)
    )
