"""Join every word of a corpus to a lexicon table with one row per distinct word.

Word frequencies are extremely skewed, so the join is split. The most frequent words, up to a
measured size limit, are broadcast and looked up map-side. All other words are exploded with their
positions and go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length

from sensorloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    to_list_array,
    to_struct_array,
)
from sensorloom.llm.corpus import ROW_KEY, select_with_row_key
from sensorloom.llm.words import Words
from sensorloom.llm.workers import (
    prepare_workers,
    iter_releasing_memory,
    make_text_udf,
    text_slices,
)
from sensorloom.operators.joins import row_bytes

Splitter = Callable[[pa.Array], Words]

FREQUENT_WORDS_BYTES = 64 << 20
# Below this count, a word costs more to broadcast to every executor than to shuffle.
MIN_FREQUENT_COUNT = 4
RARE = -1
# Texts are looked up in chunks small enough to fit in the CPU cache.
LOOKUP_CHUNK_BYTES = 1 << 20
_COUNTING_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class FrequentWords:
    """Lexicon rows for the frequent words, sorted by descending count."""

    table: pa.RecordBatch

    def rows_of(self, words: Words) -> RaggedArray:
        """Return the table row index for each word of each text, or :data:`RARE` if absent.

        Words are looked up by hash and then compared, so a collision costs time but is harmless.
        For short words, which are the majority, comparing lengths is sufficient.
        """
        index, rows_by_hash = self._by_hash
        rows = rows_by_hash[index.get_indexer(words.hashes().values)]
        is_resolved = (self._short_lengths.take(rows) == words.spellings.lengths) | (
            rows == RARE
        )
        unresolved = np.flatnonzero(~is_resolved)
        spellings = words.spellings.to_binary().take(unresolved)
        vocabulary = self.table["word"]
        is_mismatch = pc.not_equal(vocabulary.take(rows[unresolved]), spellings)
        if len(collisions := pc.indices_nonzero(is_mismatch).to_numpy()):
            exact_rows = pc.index_in(spellings.take(collisions), value_set=vocabulary)
            rows[unresolved[collisions]] = exact_rows.fill_null(RARE).to_numpy()
        return RaggedArray(rows, words.offsets)

    @cached_property
    def _short_lengths(self) -> np.ndarray:
        """Word lengths in bytes, or -1 above eight. Short words of equal length never share a hash."""
        lengths = pc.binary_length(self.table["word"]).to_numpy()
        return np.append(np.where(lengths <= 8, lengths, -1), -1).astype(np.int8)

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray]:
        """A hash index built once per worker. A miss selects the last entry, the RARE sentinel."""
        vocabulary = RaggedArray.of_bytes(self.table["word"])
        hashes = pd.Index(
            hash_spans(
                vocabulary.values, vocabulary.offsets[:-1], vocabulary.offsets[1:]
            )
        )
        rows = np.flatnonzero(~hashes.duplicated())
        return hashes[rows], np.append(rows, RARE).astype(np.int32)


@dataclass(frozen=True)
class SplitLexicon:
    """A lexicon split into broadcast ``frequent`` words and a DataFrame of ``rare`` words."""

    frequent: Broadcast[FrequentWords]
    rare: DataFrame


def count_words(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``word`` with its ``count``, pre-aggregating before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            for chunk in text_slices(batch["text"], _COUNTING_CHUNK_BYTES):
                counts = pc.value_counts(
                    split(batch["text"][chunk]).spellings.to_binary()
                )
                yield pa.record_batch(counts.flatten(), names=["word", "count"])

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def split_lexicon(
    lexicon: DataFrame, max_bytes: int = FREQUENT_WORDS_BYTES
) -> SplitLexicon:
    """Broadcast the most frequent words of a materialized lexicon, up to a measured ``max_bytes``."""
    log2_count = length(F.bin("count")) - 1
    bucket_sizes = lexicon.groupBy(log2_count).agg(F.sum(row_bytes(lexicon))).collect()
    threshold, total_bytes = MIN_FREQUENT_COUNT, 0
    for exponent, bucket_bytes in sorted(bucket_sizes, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            threshold = max(threshold, 2 << exponent)
            break
    frequent = _broadcast_words(lexicon.where(col("count") >= threshold))
    pa.default_memory_pool().release_unused()
    return SplitLexicon(frequent, lexicon.where(col("count") < threshold))


def rare_occurrences(
    docs: DataFrame, split: Splitter, lexicon: SplitLexicon
) -> DataFrame:
    """Return the row key, ``position`` and lexicon columns for each occurrence of a rare word.

    Out-of-vocabulary words are dropped. Duplicate documents produce duplicate rows.
    """
    frequent = lexicon.frequent

    def find_rare_words(texts: pa.Array) -> pa.Array:
        words = split(texts)
        rows = frequent.value.rows_of(words)
        is_rare = rows.values == RARE
        positions = rows.with_values(rows.positions().astype(np.int32)).where(is_rare)
        spellings = words.spellings.to_binary().filter(is_rare)
        return to_list_array(
            to_struct_array(position=positions.values, word=spellings),
            positions.offsets,
        )

    return_type = "array<struct<position: int, word: binary>>"
    rare_words_udf = make_text_udf(
        docs.sparkSession, find_rare_words, return_type, LOOKUP_CHUNK_BYTES
    )
    occurrences = select_with_row_key(docs, "text").select(
        *ROW_KEY, inline(rare_words_udf("text"))
    )
    return occurrences.join(lexicon.rare, "word")


def _broadcast_words(df: DataFrame) -> Broadcast[FrequentWords]:
    table = df.toArrow().sort_by([("count", "descending")])
    table = pa.record_batch([column.combine_chunks() for column in table], table.schema)
    pa.default_memory_pool().release_unused()
    return df.sparkSession.sparkContext.broadcast(FrequentWords(table))
