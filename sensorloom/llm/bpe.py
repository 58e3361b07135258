"""Byte-level BPE that encodes each distinct word in the corpus only once.

Pre-tokens are deduplicated into a lexicon, and BPE merges run once per entry. The token ids are then
joined back to the pre-tokens (see :mod:`sensorloom.llm.lexicon`) and reassembled in position order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array, struct

from sensorloom.llm.arrays import (
    RaggedArray,
    list_offsets,
    lengths_to_offsets,
    pack_varints,
    ragged_ranges,
    chunk_by_weight,
    to_struct_array,
    unpack_varints,
)
from sensorloom.llm.corpus import ROW_KEY, select_with_row_key
from sensorloom.llm.lexicon import (
    FREQUENT_WORDS_BYTES,
    LOOKUP_CHUNK_BYTES,
    RARE,
    count_words,
    rare_occurrences,
    split_lexicon,
)
from sensorloom.llm.pretokens import split_pretokens
from sensorloom.llm.token_ids import TOKEN_IDS_SCHEMA, id_columns
from sensorloom.llm.workers import (
    prepare_workers,
    iter_releasing_memory,
    make_text_udf,
    text_slices,
)
from sensorloom.operators.joins import join_null_safe
from sensorloom.runtime.scratch import staged, materialize_to_parquet

Ranks = Mapping[bytes, int]

# Cap the vocabulary size because it is broadcast to every executor.
MAX_VOCABULARY_BYTES = 16 << 20

# An outline (a document's varint-packed lexicon indices) grows tenfold when expanded to token ids,
# so both encoding and decoding work in small chunks.
_OUTLINE_CHUNK_BYTES = 1 << 17
_DECODING_CHUNK_IDS = 1 << 19


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = token_ends[end]
        if start and (rank := get_rank(word[prev_start:end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start, start, end))
        if end < size and (rank := get_rank(word[start:next_end])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, next_end))
    return [
        ranks[word[start:end]] for start, end in enumerate(token_ends[:size]) if end
    ]


def encode(
    docs: DataFrame, ranks: Ranks, broadcast_bytes: int = FREQUENT_WORDS_BYTES
) -> DataFrame:
    """Tokenize ``docs``, returning only ``doc_id``, ``ids`` and ``id_bytes`` for each row.

    Null and empty texts produce no token ids. Rows with a null or duplicate ``doc_id`` are encoded
    normally, and special token strings are treated as plain text. ``broadcast_bytes`` limits the
    size of the frequent-word lexicon; it affects the query plan but never the result.
    """
    _check_vocabulary(ranks)
    spark = docs.sparkSession
    with staged(_encode_distinct_words(docs, ranks)) as words:
        lexicon = split_lexicon(words, broadcast_bytes)
        sorted_occurrences = sort_array(collect_set(struct("position", "ids")))
        rare_by_doc = rare_occurrences(docs, split_pretokens, lexicon).groupBy(*ROW_KEY)
        rare_ids = materialize_to_parquet(
            rare_by_doc.agg(sorted_occurrences["ids"].alias("rare_ids"))
        )
    frequent_broadcast = lexicon.frequent

    # Shuffle outlines for the rare-word join, since they are a third the size of the text.
    def build_outlines(texts: pa.Array) -> pa.Array:
        lexicon_rows = frequent_broadcast.value.rows_of(split_pretokens(texts))
        return pack_varints(lexicon_rows.with_values(lexicon_rows.values - RARE))

    @arrow_udf(TOKEN_IDS_SCHEMA)
    def assemble_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent_ids = RaggedArray.of_lists(frequent_broadcast.value.table["ids"])
        for outlines, batch_rare_ids in iter_releasing_memory(batches):
            for chunk in text_slices(outlines, _OUTLINE_CHUNK_BYTES):
                yield _fill_outlines(
                    outlines[chunk], frequent_ids, batch_rare_ids[chunk].flatten()
                )

    outline_udf = make_text_udf(spark, build_outlines, "binary", LOOKUP_CHUNK_BYTES)
    outlines = select_with_row_key(docs, outline_udf("text").alias("outline"))
    # Use a sort-merge join: both sides have a row for nearly every document, too many to broadcast.
    joined = join_null_safe(outlines, rare_ids.hint("merge"), ROW_KEY, "left")
    assembled = joined.select(
        "doc_id", assemble_token_ids("outline", "rare_ids").alias("encoded")
    )
    return assembled.select("doc_id", "encoded.*")


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids`` into a new binary column, ``decoded``.

    Null and empty lists decode to empty bytes. A list containing a null or out-of-vocabulary id
    decodes to null. Ids are looked up with a map-side join on each Arrow batch, because exploding
    to one Spark row per token would cost several times as much as the entire encoding step.
    """
    _check_vocabulary(ranks)
    prepare_workers(encoded.sparkSession)
    table = pa.table({"id": pa.array(ranks.values(), pa.int32()), "token": list(ranks)})
    table_broadcast = encoded.sparkSession.sparkContext.broadcast(table)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in iter_releasing_memory(batches):
            for chunk in chunk_by_weight(
                np.diff(list_offsets(ids)), _DECODING_CHUNK_IDS
            ):
                yield _concat_token_bytes(ids[chunk], table_broadcast.value)

    return encoded.withColumn("decoded", decode_batches("ids"))


def _check_vocabulary(ranks: Ranks) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary is larger than {MAX_VOCABULARY_BYTES} bytes")


def _encode_distinct_words(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Return the distinct pre-tokens with their counts and token ``ids``."""
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    @arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        vocabulary = ranks_broadcast.value
        ids = [
            encode_word(word, vocabulary)
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return count_words(docs, split_pretokens).withColumn("ids", encode_words("word"))


def _fill_outlines(
    outlines: pa.Array, frequent_ids: RaggedArray, rare_ids: pa.Array
) -> pa.Array:
    """Expand each word in the outlines to its token ids. ``rare_ids`` must be in position order."""
    words = unpack_varints(outlines)
    rare_tokens = RaggedArray.of_lists(rare_ids)
    lexicon_rows = words.values + RARE
    is_rare = lexicon_rows == RARE
    starts = frequent_ids.offsets[lexicon_rows]
    sizes = frequent_ids.offsets[lexicon_rows + 1] - starts
    sizes[is_rare] = rare_tokens.lengths

    rare_token_mask = np.repeat(is_rare, sizes)
    ids = np.empty(len(rare_token_mask), np.int32)
    ids[rare_token_mask] = rare_tokens.values
    ids[~rare_token_mask] = frequent_ids.values[
        ragged_ranges(starts[~is_rare], sizes[~is_rare]).values
    ]
    return to_struct_array(
        **id_columns(RaggedArray(ids, lengths_to_offsets(sizes)).merged(words.offsets))
    )


def _concat_token_bytes(ids: pa.Array, token_table: pa.Table) -> pa.Array:
    offsets = list_offsets(ids)
    token_indices = pc.index_in(ids.flatten(), value_set=token_table["id"])
    tokens = token_table["token"].combine_chunks().take(token_indices)
    has_unknown_id = RaggedArray(
        token_indices.is_null().to_numpy(zero_copy_only=False), offsets
    ).sums()
    return pc.if_else(
        has_unknown_id, None, RaggedArray.of_bytes(tokens).merged(offsets).to_binary()
    )
