"""Joins between a large, possibly skewed table and a table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from sensorloom.runtime.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.sensorloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size. Supports atomic types and numeric arrays."""
    size = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += (
                coalesce(array_size(field.name), lit(0)).cast("bigint") * _FIELD_BYTES
            )
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return size


def measure_bytes(df: DataFrame) -> int:
    """Return the sum of :func:`row_bytes` over all rows."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the broadcast limit.

    Measuring triggers a scan, so ``df`` should be a checkpoint or a table.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return broadcast(df) if measure_bytes(df) <= limit else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a derived lookup table with few rows per key.

    The lookup table is checkpointed and measured. A small one is broadcast to avoid shuffling
    ``df``. A larger one uses a shuffle join, and since its plan no longer ends in an aggregate,
    adaptive query execution (AQE) can split the skewed keys of ``df`` across tasks. With
    ``null_safe``, null keys match each other.
    """
    right_df = broadcast_if_small(checkpoint(lookup_df))
    if null_safe:
        return join_null_safe(df, right_df, keys, how)
    return df.join(right_df, list(keys), how)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of each join key."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, which may be far larger than ``df``.

    A plain anti join would shuffle every existing key for each small load. Semi-joining to the
    incoming keys first means the existing keys are only scanned. ``df`` is read twice.
    """
    incoming_keys_df = df.select(*keys).distinct()
    matched_keys_df = lookup_join(
        existing_df.select(*keys).distinct(),
        incoming_keys_df,
        keys,
        "left_semi",
        null_safe=True,
    )
    return lookup_join(df, matched_keys_df, keys, "left_anti", null_safe=True)
