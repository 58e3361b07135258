"""Deduplicate rows by key.

These operators use aggregates rather than window functions to get map-side partial aggregation.
A message repeated a billion times therefore shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct


def first_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, with the key's row count in ``count_as`` if set."""
    return _one_per_key(frame, keys, order, min_by, count_as)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _one_per_key(frame, keys, order, max_by, None)


def all_equal(name: str) -> Column:
    """Return a null-safe aggregate that checks whether a column is constant within a group."""
    non_null_count = count(name)
    return (non_null_count == 0) | (
        (non_null_count == count("*")) & (F.min(name) == F.max(name))
    )


def _one_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    value_cols = [name for name in frame.columns if name not in keys]
    deduplicated = frame.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_row"),
        count("*").alias("_rows"),
    )
    count_cols = [col("_rows").alias(count_as)] if count_as else []
    return deduplicated.select(*keys, "_row.*", *count_cols)
