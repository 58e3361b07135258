"""Distinguish readings misdated by a clock fault from readings around a real outage.

A clock that is off by weeks dates a few messages outside the store's covered date range. Trusting
those timestamps would make the entire period in between look like an outage.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, when

from sensorloom.functions.times import day_of, tumbling_window_start, in_day_range
from sensorloom.runtime.scratch import checkpoint
from sensorloom.settings import DayRange

# A day is covered if it has at least this fraction of the busiest day's hourly row count.
MIN_COVERAGE = 0.05
# A sensor's timestamps are trusted if it has at least this many hours outside the covered range.
MIN_VALID_HOURS = 24


def get_covered_day_range(hourly_df: DataFrame) -> DayRange:
    """Return the range from the first to the last day with site-wide data; unbounded if no rows.

    The range extends over adjacent days with any rows, since a store may start or end mid-day.
    Only days separated from it by a gap are excluded.
    """
    daily_counts = dict(hourly_df.groupBy(day_of("hour_start")).count().collect())
    min_rows = MIN_COVERAGE * max(daily_counts.values(), default=0)
    covered_days = [
        day for day, row_count in daily_counts.items() if row_count >= min_rows
    ]
    if not covered_days:
        return DayRange()
    one_day = timedelta(days=1)
    start = min(covered_days)
    end = max(covered_days) + one_day
    while start - one_day in daily_counts:
        start -= one_day
    while end in daily_counts:
        end += one_day
    return DayRange(start, end)


def flag_clock_faults(hourly_df: DataFrame, day_range: DayRange) -> DataFrame:
    """Flag hourly rows outside ``day_range`` as ``wrong_clock`` if the sensor has few such hours."""
    out_of_range = ~in_day_range(day_of("hour_start"), day_range)
    sensor_window = Window.partitionBy("sensor_id")
    rank = dense_rank().over(sensor_window.orderBy(out_of_range.desc(), "hour_start"))
    out_of_range_hours = F.max(when(out_of_range, col("_rank"))).over(sensor_window)
    flagged_df = hourly_df.withColumn("_rank", rank).withColumn(
        "wrong_clock", out_of_range & (out_of_range_hours < MIN_VALID_HOURS)
    )
    return flagged_df.drop("_rank")


def drop_clock_faults(hourly_df: DataFrame) -> tuple[DataFrame, DayRange]:
    """Return the hourly rows without clock faults, along with the covered day range."""
    checkpointed_df = checkpoint(hourly_df)
    day_range = get_covered_day_range(checkpointed_df)
    return (
        flag_clock_faults(checkpointed_df, day_range)
        .where("NOT wrong_clock")
        .drop("wrong_clock"),
        day_range,
    )


def clock_faults(readings: DataFrame) -> DataFrame:
    """Return the count and time range of misdated readings for each sensor with a clock fault."""
    time_col = "message_date"
    hourly_df = checkpoint(
        readings.withColumn("hour_start", tumbling_window_start(time_col))
        .groupBy("sensor_id", "hour_start")
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
    )
    misdated_df = flag_clock_faults(hourly_df, get_covered_day_range(hourly_df)).where(
        "wrong_clock"
    )
    return misdated_df.groupBy("sensor_id").agg(
        F.sum("rows").alias("misdated_readings"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
