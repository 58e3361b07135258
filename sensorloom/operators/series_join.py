"""Multi-way full outer join of series, where duplicate keys produce a Cartesian product.

Adaptive query execution cannot split skewed keys in a full outer join, and chained joins shuffle
each series separately. Instead, duplicate rows are reduced to counts, and one aggregation resolves
all keys where each series has at most one distinct value. Only the remaining keys need a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sensorloom.operators.frames import repeat_rows, union_all
from sensorloom.operators.joins import broadcast_if_small, join_null_safe, lookup_join
from sensorloom.runtime.scratch import checkpoint

# The join key is salted when a series has more than this many distinct values for one key.
VALUES_PER_LANE = 1_000


def outer_join_series(
    series: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join DataFrames that each have ``keys`` and one value column, named as in ``series``.

    Each key yields the Cartesian product of the matching rows from each series; a series without
    the key contributes null. Null keys match each other.
    """
    names = list(series)
    value_counts_df = checkpoint(_count_distinct_values(series, keys))
    summary_df = value_counts_df.groupBy(*keys).agg(
        *(_summarise_series(name) for name in names)
    )
    has_conflict = reduce(or_, (col(name)["variants"] > 1 for name in names))

    combined_df = summary_df.where(~has_conflict)
    conflicts_df = checkpoint(summary_df.where(has_conflict))
    if not conflicts_df.isEmpty():
        combined_df = combined_df.unionByName(
            _expand_conflicting_values(conflicts_df, value_counts_df, keys, names)
        )

    row_counts_df = combined_df.select(
        *keys,
        *(col(name)["value"].alias(name) for name in names),
        reduce(mul, (col(name)["copies"] for name in names)).alias("_copies"),
    )
    return repeat_rows(row_counts_df, "_copies", "_copy", spread=True).select(
        *keys, *names
    )


def _count_distinct_values(
    series: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each distinct value per key and series.

    Values are compared as strings because grouping would normalize -0.0 to 0.0.
    """
    unioned_df = union_all(
        df.select(*keys, lit(name).alias("_series"), col(name).alias("_value"))
        for name, df in series.items()
    )
    return (
        unioned_df.groupBy(
            *keys, "_series", col("_value").cast("string").alias("_text")
        )
        .agg(F.max("_value").alias("_value"), count("*").alias("_copies"))
        .drop("_text")
    )


def _value_summary_struct(
    distinct_count: Column, value: Column, copies: Column
) -> Column:
    return struct(
        distinct_count.alias("variants"), value.alias("value"), copies.alias("copies")
    )


def _summarise_series(name: str) -> Column:
    """Aggregate a series' distinct count, value and number of copies for a key.

    The value and copies are only meaningful when the distinct count is at most one.
    """
    in_series = col("_series") == name
    copies = coalesce(F.max(when(in_series, col("_copies"))), lit(1))
    return _value_summary_struct(
        count_if(in_series), F.max(when(in_series, col("_value"))), copies
    ).alias(name)


def _salt_bucket_count(distinct_count: Column) -> Column:
    return greatest(ceil(distinct_count / VALUES_PER_LANE), lit(1))


def _expand_conflicting_values(
    conflicts_df: DataFrame,
    value_counts_df: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Expand each series summary that has multiple distinct values into one row per value."""
    distinct_counts_df = (
        conflicts_df.select(
            *keys, *(col(name)["variants"].alias(name) for name in names)
        )
        .unpivot(list(keys), list(names), "_series", "_variants")
        .where(col("_variants") > 1)
    )
    conflicting_values_df = lookup_join(
        value_counts_df, distinct_counts_df, [*keys, "_series"], "inner", null_safe=True
    )
    salt = pmod(xxhash64("_value"), _salt_bucket_count(col("_variants")))
    salted_values_df = broadcast_if_small(
        checkpoint(conflicting_values_df.withColumn("_lane", salt))
    )
    expanded_df = conflicts_df
    for name in names:
        distinct_count = col(name)["variants"]
        replicated_df = expanded_df.withColumn(
            "_lane", explode(sequence(lit(0), _salt_bucket_count(distinct_count) - 1))
        )
        series_values_df = salted_values_df.where(col("_series") == name)
        value_summary = when(
            distinct_count > 1,
            _value_summary_struct(distinct_count, col("_value"), col("_copies")),
        )
        expanded_df = (
            join_null_safe(replicated_df, series_values_df, [*keys, "_lane"], "left")
            .where((distinct_count <= 1) | col("_copies").isNotNull())
            .withColumn(name, value_summary.otherwise(col(name)))
            .select(*keys, *names)
        )
    return expanded_df
