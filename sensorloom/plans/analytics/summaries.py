"""Hourly and daily summary statistics for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping, percentile_approx, when

from sensorloom.functions.times import MINUTES_PER_HOUR, day_of
from sensorloom.operators.resample import resample_mean
from sensorloom.plans.analytics.values import (
    SERIES_KEYS,
    get_distinct_values,
    parse_numeric_values,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def resample_readings(
    readings: DataFrame, plot_labels: DataFrame, period_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Resample each series to period means on a gap-free grid from its first value to its last."""
    values = get_distinct_values(readings, plot_labels)
    return resample_mean(values, SERIES_KEYS, "message_date", "value", period_minutes)


def daily_rollup(
    readings: DataFrame, sensors: DataFrame, plot_labels: DataFrame
) -> DataFrame:
    """Compute daily statistics per label at three levels: ``sensor``, ``network`` and ``all``.

    Values are pre-aggregated to one row per series and day before the join and rollup, so each
    group's row count equals its distinct sensor count.
    """
    daily_series_stats = (
        get_distinct_values(readings, plot_labels)
        .groupBy(*SERIES_KEYS, day_of("message_date").alias("reading_day"))
        .agg(
            count("*").alias("values"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    keys = ["plot_label", "reading_day", "network_id", "sensor_id"]
    level = (
        when(grouping("sensor_id") == 0, "sensor")
        .when(grouping("network_id") == 0, "network")
        .otherwise("all")
    )
    statistics = {
        "sensor_count": count("*"),
        "value_count": F.sum("values"),
        "min_value": F.min("least"),
        "mean_value": F.sum("total") / F.sum("values"),
        "max_value": F.max("greatest"),
    }
    return (
        daily_series_stats.join(sensors.select("sensor_id", "network_id"), "sensor_id")
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in statistics.items()),
        )
        .select("rollup_level", *keys, *statistics)
    )


def daily_quantiles(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` per label and day using bounded-size sketches.

    Readings are not deduplicated.
    """
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        parse_numeric_values(readings, plot_labels)
        .groupBy("plot_label", day_of("message_date").alias("reading_day"))
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
