"""Positional inverted index and phrase search over a corpus.

The index is split into segments of a few megabytes of text, with consecutive word positions within
each segment. It stores one posting list per segment and term, so list size does not grow with the
corpus, even for frequent terms, and building the index requires no shuffle. A search reads only the
posting lists of its query terms.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from sensorloom.llm.corpus import ROW_KEY, select_with_row_key
from sensorloom.llm.postings import Phrases, Segment, find_phrases, build_postings
from sensorloom.llm.words import NOT_ALPHANUMERIC, split_words
from sensorloom.llm.workers import prepare_workers, iter_releasing_memory, text_slices
from sensorloom.operators.frames import union_all
from sensorloom.operators.joins import lookup_join

WINDOW_WORDS = 10
SEGMENT_BYTES = 5 << 20
# Approximate text size of each block of query items, which bounds the broadcast size.
ITEM_BLOCK_BYTES = 8 << 20

DOCUMENT_KEY = ("segment", "document")

_INDEX_SCHEMA = (
    "segment bigint, document int, term binary, count bigint, positions binary"
)
_MATCH_SCHEMA = "segment bigint, document int, start bigint, end bigint"


def build_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index. Write the result to a table before searching it.

    Terms are runs of digits, letters a-z in either case and non-ASCII characters. Rows with a
    ``term`` hold its postings for one segment. The remaining rows hold document metadata, one per
    row of ``docs``, including documents with no words.
    """
    prepare_workers(docs.sparkSession)
    texts = select_with_row_key(docs, "text")
    schema = StructType(
        [*texts.select(*ROW_KEY).schema, *StructType.fromDDL(_INDEX_SCHEMA)]
    )
    return texts.mapInArrow(_index_partition, schema.toNullable())


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the :data:`DOCUMENT_KEY`, row key and ``n_words`` of each indexed document."""
    doc_rows = index.where(col("document").isNotNull())
    return doc_rows.select(*DOCUMENT_KEY, *ROW_KEY, col("count").alias("n_words"))


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search the stored index for any ``window`` consecutive words of each item's ``text``.

    A shorter item is matched as a single phrase, and an item with no words never matches. ``slop``
    allows up to that many intervening words, but word order must still match. Returns ``item_id``,
    the :data:`DOCUMENT_KEY`, and ``start`` and ``end`` (exclusive) as word offsets in the document.
    Overlapping matches of the same item are merged.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    prepare_workers(index.sparkSession)
    query_items = items.select("item_id", "text").where(col("text") != "").distinct()
    total_bytes = query_items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return union_all(
        _search_block(index, query_items.where(block_col == block_id), window, slop)
        for block_id in range(n_blocks)
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in iter_releasing_memory(batches):
        for row_slice in text_slices(batch["text"], SEGMENT_BYTES):
            yield from _index_segment(batch[row_slice], next(segment_ids)).to_batches()


def _index_segment(docs: pa.RecordBatch, segment_id: int) -> pa.Table:
    terms, term_ids = split_words(docs["text"], NOT_ALPHANUMERIC).numbered()
    counts, positions = build_postings(term_ids.values, len(terms))
    doc_rows = {
        **{name: docs[name] for name in ROW_KEY},
        "segment": np.full(len(docs), segment_id),
        "document": np.arange(len(docs), dtype=np.int32),
        "term": pa.nulls(len(docs), pa.binary()),
        "count": term_ids.lengths,
    }
    postings = {
        "segment": np.full(len(terms), segment_id),
        "term": terms,
        "count": counts,
        "positions": positions,
    }
    return pa.concat_tables(
        [pa.table(doc_rows), pa.table(postings)], promote_options="default"
    )


def _search_block(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    block = items.toArrow()
    terms, term_ids = split_words(
        block["text"].combine_chunks(), NOT_ALPHANUMERIC
    ).numbered()
    vocabulary = pa.table({"term": terms, "number": np.arange(len(terms))})
    query_postings = lookup_join(
        index, spark.createDataFrame(vocabulary), ["term"], "inner"
    )

    term_counts = (
        query_postings.groupBy("number").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = vocabulary.join(term_counts, "number").sort_by(
        [("count", "ascending"), ("term", "ascending")], null_placement="at_start"
    )
    phrases = Phrases.windows_of(
        term_ids, window, rarity=np.argsort(ranked["number"].to_numpy())
    )
    query_broadcast = spark.sparkContext.broadcast((block["item_id"], phrases))

    def search_segment(postings: pa.Table, docs: pa.Table) -> pa.Table:
        item_ids, query_phrases = query_broadcast.value
        postings, docs = postings.sort_by("number"), docs.sort_by("document")
        segment = Segment.unpack(
            postings["number"].to_numpy(),
            postings["positions"].combine_chunks(),
            docs["n_words"].to_numpy(),
        )
        item_idx, doc_idx, start, end = find_phrases(segment, query_phrases, slop)
        doc_keys = {name: docs[name].take(doc_idx) for name in DOCUMENT_KEY}
        return pa.table(
            {"item_id": item_ids.take(item_idx), **doc_keys, "start": start, "end": end}
        )

    posting_lists = query_postings.select(
        col("segment").alias("listed_in"), "number", "positions"
    )
    doc_lengths = indexed_documents(index).select(*DOCUMENT_KEY, "n_words")
    schema = StructType([items.schema["item_id"], *StructType.fromDDL(_MATCH_SCHEMA)])
    segments = posting_lists.groupBy("listed_in").cogroup(
        doc_lengths.groupBy("segment")
    )
    return segments.applyInArrow(search_segment, schema)
