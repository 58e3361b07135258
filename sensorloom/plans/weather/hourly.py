"""Hourly means in long format, with incremental upserts or interpolation of short gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sensorloom.functions.times import day_of, tumbling_window_start
from sensorloom.operators.resample import interpolate_hours, aggregate_period_means
from sensorloom.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sinks.upsert import upsert
from sensorloom.sources.weather import usable_polls

HOURLY_TABLE_NAME = "hourly_weather"
_HOURLY_KEY_SCHEMA = struct(device_guid=STRING, metric=STRING, hour_start=TIMESTAMP)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy(*_HOURLY_KEY_SCHEMA.names)
        .agg(
            F.sum("poll_count").alias("poll_count"),
            F.sum("value_sum").alias("value_sum"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .withColumn("day", day_of("hour_start"))
    )


# Store sums rather than means so that later loads can update an hour with all polls weighted
# equally. first_load and last_load record which loads inserted and last updated the row.
HOURLY_TABLES = {
    HOURLY_TABLE_NAME: Table(
        struct(
            _HOURLY_KEY_SCHEMA,
            poll_count=LONG,
            value_sum=DOUBLE,
            first_load=LONG,
            last_load=LONG,
            day=DATE,
        ),
        day_column="day",
        combine=_merge_partial_aggregates,
    )
}


def merge_polls(tables: TableSet, polls: DataFrame, load: Load) -> None:
    """Upsert polls into ``HOURLY_TABLES``. Late-arriving polls are aggregated by event time."""
    partials = usable_polls(polls).select(
        "device_guid",
        "metric",
        tumbling_window_start("poll_time").alias("hour_start"),
        lit(1).alias("poll_count"),
        col("value").alias("value_sum"),
        lit(load.number).alias("first_load"),
        lit(load.number).alias("last_load"),
    )
    upsert(tables, HOURLY_TABLE_NAME, partials, load)


def read_hourly_means(tables: TableSet) -> DataFrame:
    """Return the poll count, mean, and first and last load numbers for each stored hour."""
    mean = (col("value_sum") / col("poll_count")).alias("mean_value")
    return tables.read(HOURLY_TABLE_NAME).select(
        *_HOURLY_KEY_SCHEMA.names, "poll_count", mean, "first_load", "last_load"
    )


def build_merge_report(tables: TableSet, load: Load) -> DataFrame:
    """Return the stored means, labelled ``inserted``, ``updated`` or ``kept`` by the latest load."""
    action = (
        when(col("first_load") == load.number, "inserted")
        .when(col("last_load") == load.number, "updated")
        .otherwise("kept")
    )
    return (
        read_hourly_means(tables)
        .withColumn("merge_action", action)
        .drop("first_load", "last_load")
    )


def gap_filled_hours(polls: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Interpolate short gaps in hourly means. Wind direction is excluded as it wraps at 360."""
    series_keys = ["device_guid", "metric"]
    linear_polls = usable_polls(polls.where(col("metric") != "wind_direction"))
    means = aggregate_period_means(linear_polls, series_keys, "poll_time", "value")
    filled = interpolate_hours(
        means, series_keys, "hour_start", "mean_value", longest_gap
    )
    return filled.withColumnRenamed("mean_value", "hourly_value")
