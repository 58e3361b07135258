"""Write a corpus as raw token ids with a perfect hash index, and look up documents by key.

The format is described in :mod:`sensorloom.llm.token_files`. Executors open the files through
``pyarrow.fs``, so the target must be a location that both Spark and Arrow can access.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    md5,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from sensorloom.llm.arrays import RaggedArray, lengths_to_offsets, chunk_by_weight
from sensorloom.llm.perfect_hash import ABSENT
from sensorloom.llm.token_files import (
    MANIFEST,
    ROUTING_BYTES,
    Manifest,
    TokenStoreReader,
    create_file,
    write_index,
)
from sensorloom.llm.token_ids import TOKEN_IDS_SCHEMA, id_columns
from sensorloom.llm.tokenizer import DocumentTokenizer
from sensorloom.llm.workers import prepare_workers, text_slices
from sensorloom.operators.frames import repeat_rows
from sensorloom.operators.joins import lookup_join
from sensorloom.runtime import files
from sensorloom.runtime.scratch import staged

KEYS_PER_INDEX = 1 << 20

_LOCATION_COLUMNS = ("offset", "shard", "n_tokens")
_LOCATION_SCHEMA = "offset bigint, shard int, n_tokens int"
_TOKENS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    store_path: str,
    keys_per_index: int = KEYS_PER_INDEX,
) -> Manifest:
    """Tokenize ``text`` and write the token ids in ``doc_id`` order, ignoring other columns.

    Null ids sort first. Rows with the same ``doc_id`` are ordered by text hash and assigned
    sequential copy numbers. Null or empty text is stored as just the end token, and empty input
    produces an empty store. Raises ``FileExistsError`` if ``store_path`` already contains a store.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    uri = files.qualify_path(spark, store_path)
    if MANIFEST in files.names_in(spark, uri):
        raise FileExistsError(f"{store_path} already holds a token store")
    files.make_directory(spark, uri)

    with staged(_write_shards(docs, tokenizer, uri)) as entries:
        size_aggs = count("*").alias("rows"), F.sum("n_tokens").alias("tokens")
        shards = (
            entries.groupBy("partition", "file")
            .agg(*size_aggs)
            .toArrow()
            .sort_by("partition")
        )
        row_offsets = lengths_to_offsets(shards["rows"].to_numpy())
        shard_lookup = pa.table(
            [
                shards["partition"],
                np.arange(len(shards), dtype=np.int32),
                row_offsets[:-1],
            ],
            names=["partition", "shard", "first_row"],
        )
        locations = lookup_join(
            entries, spark.createDataFrame(shard_lookup), ["partition"], "inner"
        )
        n_parts = (
            int(row_offsets[-1]) // keys_per_index
            + spark.sparkContext.defaultParallelism
        )
        index_files = _write_indexes(
            _with_keys(_with_copy_numbers(locations), n_parts), uri
        )

    manifest = Manifest(
        tokenizer.id_type,
        shards["file"].to_pylist(),
        lengths_to_offsets(shards["tokens"].to_numpy())[:-1].tolist(),
        [index_files.get(part) for part in range(n_parts)],
    )
    files.write_line_atomically(spark, uri, MANIFEST, json.dumps(asdict(manifest)))
    return manifest


def get_storage_keys(docs: DataFrame) -> DataFrame:
    """Return the storage key (``doc_id``, ``copy``) for each row of ``docs``."""
    return repeat_rows(
        docs.groupBy("doc_id").count(), "count", "copy", spread=True
    ).drop("count")


def read_tokens(keys: DataFrame, store_path: str) -> DataFrame:
    """Look up documents by ``doc_id`` and an optional ``copy`` column, which defaults to 0.

    Returns both key columns, ``start`` (the global token offset), ``n_tokens``, ``ids`` and
    ``id_bytes``. Missing keys are dropped; duplicate keys produce duplicate rows.
    """
    spark = keys.sparkSession
    prepare_workers(spark)
    uri = files.qualify_path(spark, store_path)
    manifest = Manifest(**json.loads(files.read_first_line(spark, f"{uri}/{MANIFEST}")))

    def lookup_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenStoreReader(uri, manifest)
        for part, batch in _split_batches_by_column(batches, "part"):
            slots = reader.locate(part, _key_halves(batch["key"]))
            columns = [
                batch["doc_id"],
                batch["copy"],
                *(slots[name].copy() for name in _LOCATION_COLUMNS),
            ]
            yield pa.record_batch(columns, names=["doc_id", "copy", *_LOCATION_COLUMNS])

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TokenStoreReader(uri, manifest)
        for shard, batch in _split_batches_by_column(batches, "shard"):
            for chunk in chunk_by_weight(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
            ):
                yield _fetch_token_batch(reader, shard, batch[chunk])

    copy_number = col("copy") if "copy" in keys.columns else lit(0)
    lookup_keys = keys.select("doc_id", copy_number.cast("bigint").alias("copy"))
    by_index = _with_keys(lookup_keys, len(manifest.indexes)).hint("rebalance", "part")
    locations = by_index.sortWithinPartitions("part").mapInArrow(
        lookup_locations, _extend_schema(lookup_keys, _LOCATION_SCHEMA)
    )
    n_partitions = max(2 * len(manifest.shards), spark.sparkContext.defaultParallelism)
    offset_bucket = floor(col("offset") / _TOKENS_PER_BATCH)
    by_shard = locations.where(col("shard") != ABSENT).repartition(
        n_partitions, "shard", offset_bucket
    )
    return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
        fetch_tokens,
        _extend_schema(
            lookup_keys, f"start bigint, n_tokens bigint, {TOKEN_IDS_SCHEMA}"
        ),
    )


def _write_shards(docs: DataFrame, tokenizer: DocumentTokenizer, uri: str) -> DataFrame:
    """Write one shard per non-empty range partition and return each row's location."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        row_offset = 0
        token_offset = 0
        filename, file = create_file(uri, "shard", partition_id)
        with file:
            for chunk in itertools.chain([first_chunk], chunks):
                token_ids = broadcast_tokenizer.value.encode(chunk["text"])
                file.write(pa.py_buffer(token_ids.values))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "partition": np.full(len(chunk), partition_id),
                        "file": pa.repeat(filename, len(chunk)),
                        "row": row_offset + np.arange(len(chunk)),
                        "offset": token_offset + token_ids.offsets[:-1],
                        "n_tokens": token_ids.lengths,
                    }
                )
                row_offset, token_offset = row_offset + len(chunk), token_offset + len(
                    token_ids.values
                )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    entry_schema = (
        "partition bigint, file string, row bigint, offset bigint, n_tokens bigint"
    )
    return sorted_docs.mapInArrow(
        write_shard, _extend_schema(docs.select("doc_id"), entry_schema)
    )


def _with_copy_numbers(entries: DataFrame) -> DataFrame:
    """Add ``copy``, each row's offset within the contiguous rows that share its ``doc_id``."""
    ranked = entries.withColumn("rank", col("first_row") + col("row"))
    spans = ranked.groupBy("doc_id").agg(
        F.min("rank").alias("first"), count("*").alias("rows")
    )
    duplicates = spans.where(col("rows") > 1)
    copy_number = coalesce(col("rank") - col("first"), lit(0))
    return lookup_join(ranked, duplicates, ["doc_id"], null_safe=True).withColumn(
        "copy", copy_number
    )


def _with_keys(df: DataFrame, n_parts: int) -> DataFrame:
    digest = md5(concat_ws("#", "doc_id", "copy"))
    routing_hash = conv(substring(digest, 1, 2 * ROUTING_BYTES), 16, 10).cast("bigint")
    return df.withColumns({"key": unhex(digest), "part": routing_hash % n_parts})


def _write_indexes(entries: DataFrame, uri: str) -> dict[int, str]:
    """Write one index file per ``part`` and return the file names by part.

    Keys are unique and hash-partitioned, so each part stays close to its target size.
    """

    def write_part(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        filename = write_index(
            uri, part, _key_halves(table["key"].combine_chunks()), table
        )
        return pa.table({"part": [part], "file": [filename]})

    by_part = entries.select("part", "key", *_LOCATION_COLUMNS).groupBy("part")
    return dict(by_part.applyInArrow(write_part, "part bigint, file string").collect())


def _fetch_token_batch(
    reader: TokenStoreReader, shard: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    offsets = batch["offset"].to_numpy()
    lengths = batch["n_tokens"].to_numpy().astype(np.int64)
    token_ids = RaggedArray(
        reader.read(shard, offsets, lengths), lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "copy": batch["copy"],
            "start": reader.manifest.starts[shard] + offsets,
            "n_tokens": lengths,
            **id_columns(token_ids),
        }
    )


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever ``column`` changes, yielding ``(value, sub-batch)`` pairs."""
    for batch in batches:
        values = batch[column].to_numpy()
        boundaries = [*np.flatnonzero(np.diff(values, prepend=-1)), len(values)]
        for start, end in itertools.pairwise(boundaries):
            yield int(values[start]), batch[start:end]


def _key_halves(keys: pa.Array) -> np.ndarray:
    return RaggedArray.of_bytes(keys).values.view("<u8").reshape(-1, 2)


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)]).toNullable()
