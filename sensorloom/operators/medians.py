"""Exact medians computed without collecting a group's values in a single task.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. This
module counts the values, sums the counts into narrow histogram bands, and sorts only the one or
two bands that contain the group's middle ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, struct, when

from sensorloom.runtime.scratch import checkpoint

WEIGHT = "weight"

# Bands are 0.4% wide, so numbers of up to ten digits fall into about 12,000 bands.
_BANDS_PER_LOG_UNIT = 256


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per combination of ``columns`` as ``weight``, checkpointed for reuse."""
    return checkpoint(df.groupBy(*columns).agg(count("*").alias(WEIGHT)))


def medians(counts_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``median`` and ``lower_median`` per group from the output of ``value_counts``.

    The two can differ for an even count, where the median is the mean of the middle two values.
    Null values are ignored; null keys are grouped like any other key.
    """
    banded_df = counts_df.where(col(value_col).isNotNull()).select(
        struct(*keys).alias("_group"),
        _band(col(value_col)).alias("_band"),
        value_col,
        WEIGHT,
    )
    band_window = Window.partitionBy("_group", "_band").orderBy(value_col)
    ranked_df = banded_df.join(
        _middle_bands(banded_df), ["_group", "_band"]
    ).withColumn("_rank", col("_below") + F.sum(WEIGHT).over(band_window))
    lower, upper = (
        F.min(when(col("_rank") >= col(rank_col), col(value_col)))
        for rank_col in ("_lower_rank", "_upper_rank")
    )
    return (
        ranked_df.groupBy("_group")
        .agg(((lower + upper) / 2).alias("median"), lower.alias("lower_median"))
        .select("_group.*", "median", "lower_median")
    )


def _band(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing, log-scale band index."""
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)


def _middle_bands(banded_df: DataFrame) -> DataFrame:
    """Return the bands containing each group's two middle ranks, with the total weight below each."""
    group_window = Window.partitionBy("_group")
    band_weight = col("_size")
    weight_below = col("_below")
    total_weight = F.sum(band_weight).over(group_window)
    return (
        banded_df.groupBy("_group", "_band")
        .agg(F.sum(WEIGHT).alias("_size"))
        .withColumns(
            {
                "_below": F.sum(band_weight).over(group_window.orderBy("_band"))
                - band_weight,
                "_lower_rank": floor((total_weight + 1) / 2),
                "_upper_rank": floor(total_weight / 2) + 1,
            }
        )
        .where(
            (weight_below < col("_upper_rank"))
            & (weight_below + band_weight >= col("_lower_rank"))
        )
    )
