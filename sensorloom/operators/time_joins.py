"""As-of and range joins on time series.

A range condition alone would compare every row with every point. The time-bounded joins instead
explode each point into the few time buckets it can match, equi-join on the bucket, and then apply
the exact range condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from sensorloom.functions.times import (
    epoch_seconds,
    minutes_interval,
    tumbling_window_start,
)
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.operators.ordered import assign_hour_blocks, with_lead_columns
from sensorloom.runtime.scratch import checkpoint

_AS_OF_BUCKET_MINUTES = 5


def join_as_of(
    df: DataFrame,
    points_df: DataFrame,
    row_time_col: str,
    point_time_col: str,
    max_age_minutes: int,
) -> DataFrame:
    """Join each row to the latest point at or before its time.

    Rows with no such point within ``max_age_minutes`` get nulls. ``points_df`` must have one row
    per timestamp.
    """
    valid_from = col(point_time_col)
    next_time = col(f"next_{point_time_col}")
    expires_at = valid_from + minutes_interval(max_age_minutes)
    intervals_df = with_lead_columns(
        assign_hour_blocks(points_df, point_time_col), [], point_time_col
    )
    buckets_df = _explode_time_buckets(
        intervals_df, valid_from, least(next_time, expires_at), _AS_OF_BUCKET_MINUTES
    )
    is_latest = next_time.isNull() | (col(row_time_col) < next_time)
    joined_df = _join_time_buckets(
        df, buckets_df, row_time_col, _AS_OF_BUCKET_MINUTES, is_latest, "left"
    )
    return joined_df.select(*df.columns, *points_df.columns)


def join_within(
    df: DataFrame,
    points_df: DataFrame,
    row_time_col: str,
    point_time_col: str,
    tolerance_minutes: int,
) -> DataFrame:
    """Join each row to every point at most ``tolerance_minutes`` before or after it."""
    point_time = col(point_time_col)
    tolerance = minutes_interval(tolerance_minutes)
    bucket_minutes = max(tolerance_minutes, 1)
    buckets_df = _explode_time_buckets(
        points_df, point_time - tolerance, point_time + tolerance, bucket_minutes
    )
    joined_df = _join_time_buckets(
        df, buckets_df, row_time_col, bucket_minutes, lit(True), "inner"
    )
    return joined_df.select(*df.columns, *points_df.columns)


def _time_bucket(time_col: str, bucket_minutes: int) -> Column:
    return floor(epoch_seconds(time_col) / (60 * bucket_minutes))


def _explode_time_buckets(
    points_df: DataFrame, start: Column, end: Column, bucket_minutes: int
) -> DataFrame:
    bucket_ids = sequence(
        _time_bucket("_from", bucket_minutes), _time_bucket("_to", bucket_minutes)
    )
    return points_df.withColumns({"_from": start, "_to": end}).withColumn(
        "_slot", explode(bucket_ids)
    )


def _join_time_buckets(
    df: DataFrame,
    buckets_df: DataFrame,
    row_time_col: str,
    bucket_minutes: int,
    extra_condition: Column,
    how: str,
) -> DataFrame:
    in_bucket = _time_bucket(row_time_col, bucket_minutes) == col("_slot")
    in_range = col(row_time_col).between(col("_from"), col("_to"))
    return df.join(
        broadcast_if_small(checkpoint(buckets_df)),
        in_bucket & in_range & extra_condition,
        how,
    )


def join_as_of_by_key(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest event at or before each row; ties take the minimum.

    Lookback is unbounded. Distinct timestamps are sorted within each hour, and only one row per
    hour enters the per-key window, so a skewed key is distributed across many tasks.
    """
    lookup_times_df = df.select(*keys, time_col, lit(True).alias("_asked"))
    unioned_df = lookup_times_df.unionByName(
        events_df.select(*keys, time_col, value_col), allowMissingColumns=True
    )
    deduplicated_df = unioned_df.groupBy(*keys, time_col).agg(
        *(F.min(name).alias(name) for name in (value_col, "_asked"))
    )
    timeline_df = checkpoint(
        deduplicated_df.withColumn("_hour", tumbling_window_start(time_col))
    )

    closing_value = max_by(value_col, when(isnotnull(value_col), col(time_col))).alias(
        "_closing"
    )
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = timeline_df.groupBy(*keys, "_hour").agg(closing_value)
    opening_values_df = hourly_df.withColumn(
        "_opening", last("_closing", True).over(prior_hours_window)
    )

    forward_filled = last(value_col, True).over(
        Window.partitionBy(*keys, "_hour").orderBy(time_col)
    )
    joined_df = timeline_df.join(opening_values_df, [*keys, "_hour"])
    filled_df = joined_df.withColumn(value_col, coalesce(forward_filled, "_opening"))
    return lookup_join(
        df,
        filled_df.where("_asked").select(*keys, time_col, value_col),
        [*keys, time_col],
    )
