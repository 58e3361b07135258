"""Text operators as pipeline stages, each taking a session, documents and the corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from sensorloom.llm.boilerplate import remove_boilerplate
from sensorloom.llm.bpe import load_ranks
from sensorloom.llm.corpus import read_corpus_table, unpack_row_struct
from sensorloom.llm.decontamination import drop_contaminated
from sensorloom.llm.near_duplicates import drop_near_duplicates
from sensorloom.llm.queries import (
    BYTE_RANKS_FILE,
    encode_with_digest,
    vocabulary_path,
    with_decoded_digest,
)
from sensorloom.llm.toxicity import drop_toxic, train_toxicity
from sensorloom.runtime.scratch import materialize_to_parquet


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the ``data_dir`` labels; keep empty texts."""
    training_tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(*training_tables))


def without_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars``.

    Documents containing only boilerplate are dropped; those already null or blank are kept. A line
    must also occur in many distinct texts to be removed, so that the next stage can still keep one
    copy of a text duplicated across sources.
    """
    row_struct = struct("*").withField("text", lit("")).alias("row")
    packed = docs.select("doc_id", "text", "source", row_struct)
    is_unchanged = col("n_removed") == 0
    stripped = remove_boilerplate(packed, copies_count_once=True)
    cleaned = stripped.where(is_unchanged | col("text").rlike(r"\S"))
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_row_struct(cleaned, **updates)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group; texts with no words are always kept."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with the ``benchmark`` in ``data_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE ``ids`` with round-trip digests; null texts have no ids."""
    ranks = load_ranks(vocabulary_path(BYTE_RANKS_FILE))
    # Materialize before decoding to avoid keeping a second Python worker per core in memory.
    return with_decoded_digest(
        materialize_to_parquet(encode_with_digest(docs, ranks)), ranks
    )
