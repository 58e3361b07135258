"""Resample time series to regular intervals.

The windows in this module run over one row per series and period, so their size depends on the
time range rather than on the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, lead, when

from sensorloom.functions.times import (
    MINUTES_PER_HOUR,
    minutes_interval,
    tumbling_window_start,
    seconds_between,
)
from sensorloom.operators.frames import repeat_rows


def aggregate_period_means(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    period_minutes: int = MINUTES_PER_HOUR,
) -> DataFrame:
    """Compute ``value_count`` and ``mean_value`` per series and non-empty period (``hour_start``)."""
    return (
        df.withColumn("hour_start", tumbling_window_start(time_col, period_minutes))
        .groupBy(*keys, "hour_start")
        .agg(count(value_col).alias("value_count"), avg(value_col).alias("mean_value"))
    )


def fill_missing_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_minutes: int = MINUTES_PER_HOUR,
    *,
    spread: bool = False,
) -> DataFrame:
    """Add a row of nulls for every period missing between a series' first and last row.

    ``spread`` distributes the rows of a long gap across tasks, at the cost of a shuffle.
    """
    steps_df = periods_df.withColumn(
        "_steps", _periods_to_next_row(keys, time_col, period_minutes)
    )
    step = col("_step")
    value_cols = [name for name in periods_df.columns if name not in (*keys, time_col)]
    return repeat_rows(steps_df, "_steps", "_step", spread=spread).select(
        *keys,
        (col(time_col) + minutes_interval(step * period_minutes)).alias(time_col),
        *(when(step == 0, col(name)).alias(name) for name in value_cols),
    )


def resample_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    period_minutes: int = MINUTES_PER_HOUR,
) -> DataFrame:
    """Resample to period means, filling empty periods with a count of 0 and a null mean."""
    means_df = aggregate_period_means(df, keys, time_col, value_col, period_minutes)
    resampled_df = fill_missing_periods(
        means_df, keys, "hour_start", period_minutes, spread=True
    )
    return resampled_df.fillna({"value_count": 0})


def interpolate_hours(
    hourly_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap_hours: int,
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_hours`` missing hours.

    ``filled`` flags the interpolated rows. No rows are added for longer gaps.
    """
    steps = _periods_to_next_row(keys, time_col, MINUTES_PER_HOUR)
    steps_df = hourly_df.withColumns(
        {
            "_steps": when(steps <= max_gap_hours + 1, steps),
            "_rise": lead(value_col).over(Window.partitionBy(*keys).orderBy(time_col))
            - col(value_col),
        }
    )
    step = col("_step")
    interpolated = col(value_col) + col("_rise") * step / col("_steps")
    return repeat_rows(steps_df, "_steps", "_step").select(
        *keys,
        (col(time_col) + minutes_interval(step * MINUTES_PER_HOUR)).alias(time_col),
        when(step == 0, col(value_col)).otherwise(interpolated).alias(value_col),
        (step > 0).alias("filled"),
    )


def _periods_to_next_row(
    keys: Sequence[str], time_col: str, period_minutes: int
) -> Column:
    next_time = lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    return (
        seconds_between(time_col, next_time).cast("bigint") / (60 * period_minutes)
    ).cast("bigint")
