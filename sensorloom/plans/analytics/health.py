"""Sensor health reports: status metrics, outages, stuck values and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, try_divide, when

from sensorloom.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    truncate_to_second,
)
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.medians import medians, value_counts
from sensorloom.operators.ordered import (
    assign_hour_blocks,
    collapse_runs,
    with_lead_columns,
)
from sensorloom.plans.analytics.values import (
    SERIES_KEYS,
    get_distinct_values,
    parse_numeric_values,
    get_series_points,
)
from sensorloom.plans.store.status import join_status_to_readings
from sensorloom.schemas import GUID, STATUS_VALUES
from sensorloom.sinks.star import READING_CONTENT_COLUMNS

TIME = "message_date"

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def daily_health(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Aggregate message counts, pending changes, battery, voltage and signal per sensor and day.

    Each message is counted once, even if it has several measurands or duplicate status rows.
    """
    messages = (
        join_status_to_readings(readings, status)
        .groupBy("sensor_id", GUID, TIME)
        .agg(*(F.max(name).alias(name) for name in STATUS_VALUES.names))
    )
    return messages.groupBy("sensor_id", day_of(TIME).alias("reading_day")).agg(
        count("*").alias("messages"),
        count_if("pending_change").alias("pending_messages"),
        F.min("battery_level").alias("min_battery"),
        F.min("voltage").alias("min_voltage"),
        avg("signal_strength").alias("mean_signal"),
    )


def outages(
    readings: DataFrame, factor: int = 3, min_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than both ``min_seconds`` and ``factor`` times the sensor's median gap."""
    timestamps = readings.select(
        "sensor_id", truncate_to_second(TIME).alias("time")
    ).distinct()
    with_next_time = filter_not_null(
        with_lead_columns(
            assign_hour_blocks(timestamps, "time"), ["sensor_id"], "time"
        ),
        "next_time",
    )
    gap = col("gap_seconds")
    # Short gaps only matter for the median. Leaving their bounds null lets them aggregate into
    # a few rows.
    gaps = with_next_time.withColumn(
        "gap_seconds", seconds_between("time", "next_time").cast("bigint")
    )
    bounds = struct(
        col("time").alias("last_before"), col("next_time").alias("first_after")
    )
    gaps_with_bounds = gaps.withColumn("ends", when(gap > min_seconds, bounds))
    counts = value_counts(gaps_with_bounds, ["sensor_id", "gap_seconds", "ends"])
    return (
        filter_not_null(counts, "ends")
        .join(medians(counts, ["sensor_id"], "gap_seconds"), "sensor_id")
        .where(gap > factor * col("lower_median"))
        .select(
            "sensor_id",
            "ends.*",
            "gap_seconds",
            col("lower_median").alias("usual_seconds"),
        )
    )


def stuck_runs(
    readings: DataFrame,
    plot_labels: DataFrame,
    labels: Sequence[str] = ("Celsius", "Humidity"),
    min_points: int = 6,
) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive points with identical values."""
    bucketed_points = assign_hour_blocks(
        get_series_points(readings, plot_labels, labels), TIME
    )
    return collapse_runs(
        bucketed_points, SERIES_KEYS, [TIME], same=["value"], min_points=min_points
    ).select(
        *SERIES_KEYS,
        "first_time",
        "last_time",
        "point_count",
        col("value").alias("stuck_value"),
    )


def outliers(
    readings: DataFrame, plot_labels: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Find readings more than ``threshold`` robust standard deviations from their series' median.

    Duplicate readings get the same score, so only the few outliers need to be deduplicated.
    """
    score = try_divide(col("value") - col("median_value"), MAD_TO_SIGMA * col("spread"))
    series_stats = _compute_median_and_mad(get_distinct_values(readings, plot_labels))
    scored = lookup_join(
        parse_numeric_values(readings, plot_labels), series_stats, SERIES_KEYS, "inner"
    ).withColumns({"reading_value": col("value"), "score": score})
    score_columns = ["reading_value", "median_value", "score"]
    return (
        scored.where(F.abs("score") > threshold)
        .groupBy(*READING_CONTENT_COLUMNS, "plot_label", *score_columns)
        .agg(F.min("reading_id").alias("reading_id"))
        .select("reading_id", *SERIES_KEYS, TIME, *score_columns)
    )


def _compute_median_and_mad(values: DataFrame) -> DataFrame:
    """Compute each series' exact median and MAD from the same value counts."""
    counts = value_counts(values, [*SERIES_KEYS, "value"])
    series_medians = medians(counts, SERIES_KEYS, "value").select(
        *SERIES_KEYS, col("median").alias("median_value")
    )
    deviations = lookup_join(counts, series_medians, SERIES_KEYS, "inner").withColumn(
        "deviation", F.abs(col("value") - col("median_value"))
    )
    return medians(deviations, [*SERIES_KEYS, "median_value"], "deviation").select(
        *SERIES_KEYS, "median_value", col("median").alias("spread")
    )
