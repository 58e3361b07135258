"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence
from pyspark.sql.types import StructType

# Maximum length of the array exploded to replicate a row.
REPEAT_CHUNK_SIZE = 10_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns in ``defaults`` that are missing from the DataFrame."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    return reduce(lambda acc, name: acc.where(col(name).isNotNull()), columns, df)


def filter_by_network(df: DataFrame, network_id: int | None) -> DataFrame:
    """Filter on a numeric or string ``network_id`` column. ``None`` keeps all rows."""
    if network_id is None:
        return df
    target_id = lit(network_id).cast(df.schema["network_id"].dataType)
    return df.where(col("network_id") == target_id)


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition without AQE coalescing, for stages that are expensive for their input size."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, *, spread: bool = False
) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), adding a zero-based ``index_col``.

    Rows are exploded in two stages, so a large count never creates a large array. ``spread``
    repartitions between the stages to distribute the copies of one row across tasks.
    """
    last_index = greatest(col(count_col).cast("bigint"), lit(1)) - 1
    chunks_df = df.withColumn(
        "_chunk", explode(sequence(lit(0), last_index, lit(REPEAT_CHUNK_SIZE)))
    )
    if spread:
        chunks_df = repartition_without_coalescing(chunks_df)
    chunk_end = least(col("_chunk") + (REPEAT_CHUNK_SIZE - 1), last_index)
    return chunks_df.withColumn(index_col, explode(sequence("_chunk", chunk_end))).drop(
        "_chunk"
    )
