"""Daily request coverage and weather summaries per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    hypot,
    inline,
    isnotnull,
    lit,
    pmod,
    radians,
    sin,
    struct,
    when,
)

from sensorloom.functions.times import MINUTES_PER_DAY, day_of
from sensorloom.operators.resample import fill_missing_periods
from sensorloom.settings import WEATHER_METRICS
from sensorloom.sources.weather import parse_polls, usable_polls

# Wind direction is undefined when the vectors cancel out to a mean shorter than this.
_MIN_WIND_VECTOR_LENGTH = 1e-6
# Snap directions this close to north to 0, so rounding error cannot turn 0 into nearly 360.
_NORTH_TOLERANCE = 1e-9


def request_coverage(polls: DataFrame) -> DataFrame:
    """Count total and usable polls for every metric and day in each station's request date range.

    A poll is usable if it has a value and a valid timestamp on the requested day.
    """
    is_usable = isnotnull("value") & (day_of("poll_time") == col("request_day"))

    def count_polls(metric: str) -> Column:
        is_metric = col("metric") == metric
        counts = count_if(is_metric).alias("polls"), count_if(
            is_metric & col("usable")
        ).alias("usable")
        return struct(*counts).alias(metric)

    def build_coverage_row(metric: str) -> Column:
        return struct(
            lit(metric).alias("metric"),
            day_of("day").alias("request_day"),
            coalesce(f"{metric}.polls", lit(0)).alias("polls"),
            coalesce(f"{metric}.usable", lit(0)).alias("usable_polls"),
        )

    daily_counts = (
        parse_polls(polls)
        .withColumn("usable", is_usable)
        .groupBy("device_guid", col("request_day").cast("timestamp_ntz").alias("day"))
        .agg(*map(count_polls, WEATHER_METRICS))
    )
    return (
        fill_missing_periods(daily_counts, ["device_guid"], "day", MINUTES_PER_DAY)
        .select("device_guid", inline(array(*map(build_coverage_row, WEATHER_METRICS))))
        .withColumn("missing", col("polls") == 0)
    )


def daily_summary(polls: DataFrame) -> DataFrame:
    """Aggregate deduplicated polls into daily temperature, rainfall and wind stats per station."""
    deduplicated = (
        usable_polls(polls)
        .select("device_guid", "metric", "poll_time", "value")
        .distinct()
    )
    return deduplicated.groupBy(
        "device_guid", day_of("poll_time").alias("poll_day")
    ).agg(
        count("*").alias("poll_count"),
        F.min(_metric_value("temperature")).alias("min_temperature"),
        avg(_metric_value("temperature")).alias("mean_temperature"),
        F.max(_metric_value("temperature")).alias("max_temperature"),
        F.sum(_metric_value("rainfall")).alias("total_rainfall"),
        F.max(_metric_value("wind_speed")).alias("max_wind_speed"),
        mean_direction(_metric_value("wind_direction")).alias("wind_direction"),
    )


def mean_direction(degrees: Column) -> Column:
    """Return an aggregate expression for the circular mean, e.g. 340 and 40 average to 10."""
    east = avg(sin(radians(degrees)))
    north = avg(cos(radians(degrees)))
    signed_angle = F.degrees(atan2(east, north))
    bearing = when(F.abs(signed_angle) < _NORTH_TOLERANCE, 0.0).otherwise(
        pmod(signed_angle, 360)
    )
    return when(hypot(east, north) >= _MIN_WIND_VECTOR_LENGTH, bearing)


def _metric_value(metric: str) -> Column:
    return when(col("metric") == metric, col("value"))
