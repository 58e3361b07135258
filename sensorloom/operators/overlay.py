"""Apply corrections to base rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, min_by, struct, when


def overlay_corrections(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: Sequence[str],
    is_correction: Column,
) -> DataFrame:
    """Return each key's first correction, with nulls filled from its first base row.

    ``has_base`` and ``has_correction`` indicate which row types exist for the key, and ``changed``
    whether the result differs from an existing base row. A single aggregation selects both rows,
    so the input is read and shuffled once.
    """

    def first_matching(condition: Column) -> Column:
        return min_by(
            when(condition, struct(*value_cols)), when(condition, struct(*order))
        )

    aggregated_df = df.groupBy(*keys).agg(
        first_matching(~is_correction).alias("_base"),
        first_matching(is_correction).alias("_correction"),
    )
    base = col("_base")
    correction = col("_correction")
    merged_values = [
        coalesce(correction[name], base[name]).alias(name) for name in value_cols
    ]
    return aggregated_df.select(
        *keys,
        *merged_values,
        base.isNotNull().alias("has_base"),
        correction.isNotNull().alias("has_correction"),
        (base.isNotNull() & ~struct(*merged_values).eqNullSafe(base)).alias("changed"),
    )
