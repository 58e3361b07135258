"""Corpus readers and helpers for joining shuffled results back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from sensorloom.runtime import files
from sensorloom.sources.tables import table_path

# Document ids may be null or duplicated, so the join key also includes a hash of the text.
ROW_KEY = ("doc_id", "text_hash")

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file so it does not run as one task."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    if (
        files.is_directory(spark, path)
        or files.get_file_size(spark, path) > _ROW_GROUP_BYTES
    ):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the :data:`ROW_KEY` and the given columns."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select the :data:`ROW_KEY` and nest all columns in a ``row`` struct to avoid name collisions."""
    return select_with_row_key(docs, struct("*").alias("row"))


def unpack_row_struct(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_row_struct`; ``results`` add or replace columns."""
    original_columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    result_columns = {name: column.alias(name) for name, column in results.items()}
    return rows.select(*(original_columns | result_columns).values())
