"""Reports that join indoor readings to the site's weather data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, sequence

from sensorloom.functions.statistics import correlation
from sensorloom.functions.times import (
    MINUTES_PER_HOUR,
    day_of,
    minutes_interval,
    tumbling_window_start,
)
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.pivot import pivot_by_label
from sensorloom.operators.time_joins import join_as_of
from sensorloom.plans.analytics.values import (
    get_distinct_values,
    aggregate_hourly_means,
)
from sensorloom.settings import SITE_STATION
from sensorloom.sources.weather import get_station_polls

_INDOOR_COLUMNS = {"Celsius": "indoor_temperature", "Humidity": "indoor_humidity"}
_MIN_PAIRS = 3
_MIN_VALUE_RANGE = 1e-6


def hourly_weather(
    polls: DataFrame, metrics: Sequence[str], station: str = SITE_STATION
) -> DataFrame:
    """Compute a station's hourly means, with one column per metric."""
    hourly = get_station_polls(polls, station, metrics).withColumn(
        "hour_start", tumbling_window_start("poll_time")
    )
    return pivot_by_label(
        hourly, ["hour_start"], "metric", "value", {name: name for name in metrics}, avg
    )


def hourly_beside_weather(
    readings: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
) -> DataFrame:
    """Left join each sensor's hourly temperature and humidity to that hour's weather."""
    indoor_means = _pivot_hourly_means(readings, plot_labels, _INDOOR_COLUMNS)
    weather = hourly_weather(polls, ["temperature", "humidity", "solar"], station)
    return lookup_join(indoor_means, weather, ["hour_start"]).select(
        *indoor_means.columns,
        col("temperature").alias("outdoor_temperature"),
        col("humidity").alias("outdoor_humidity"),
        "solar",
    )


def condensation_risk(
    readings: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
    temperature_factor: float = 0.5,
) -> DataFrame:
    """Estimate the dew point margin of the room's coldest surface per sensor and day.

    The surface temperature is interpolated between the outdoor (0) and indoor (1) temperatures by
    ``temperature_factor``; 0.5 suits an old window. ``risk_hours`` counts the hours with a zero or
    negative margin.
    """
    label_columns = {"Celsius": "indoors", "DewPoint": "dew_point"}
    indoor_means = _pivot_hourly_means(readings, plot_labels, label_columns)
    joined = lookup_join(
        indoor_means,
        hourly_weather(polls, ["temperature"], station),
        ["hour_start"],
        "inner",
    )
    outdoor_temp = col("temperature")
    surface_temp = outdoor_temp + temperature_factor * (col("indoors") - outdoor_temp)
    return (
        filter_not_null(
            joined.withColumn("margin", F.round(surface_temp - col("dew_point"), 9)),
            "margin",
        )
        .groupBy("sensor_id", day_of("hour_start").alias("reading_day"))
        .agg(
            count("*").alias("covered_hours"),
            count_if(col("margin") <= 0).alias("risk_hours"),
            F.min("margin").alias("min_margin"),
        )
    )


def with_latest_temperature(
    readings: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
    max_age_minutes: int = 120,
) -> DataFrame:
    """Add the latest ``poll_time`` and ``outdoor_temperature`` as of each reading's timestamp."""
    outdoor_temps = (
        get_station_polls(polls, station, ["temperature"])
        .groupBy("poll_time")
        .agg(F.max("value").alias("outdoor_temperature"))
    )
    return join_as_of(
        readings, outdoor_temps, "message_date", "poll_time", max_age_minutes
    )


def lagged_correlations(
    readings: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
    max_lag_hours: int = 12,
) -> DataFrame:
    """Correlate each room's hourly temperature with outdoor temperature ``lag_hours`` earlier."""
    lags = explode(sequence(lit(0), lit(max_lag_hours)))
    lagged_weather = (
        hourly_weather(polls, ["temperature"], station)
        .withColumn("lag_hours", lags)
        .withColumn(
            "hour_start",
            col("hour_start") + minutes_interval(col("lag_hours") * MINUTES_PER_HOUR),
        )
    )
    return (
        lookup_join(
            aggregate_hourly_means(readings, plot_labels, ["Celsius"]),
            lagged_weather,
            ["hour_start"],
            "inner",
        )
        .groupBy("sensor_id", "lag_hours")
        .agg(
            count("*").alias("pair_count"),
            correlation("mean_value", "temperature", _MIN_VALUE_RANGE).alias(
                "correlation"
            ),
        )
        .where(col("pair_count") >= _MIN_PAIRS)
    )


def _pivot_hourly_means(
    readings: DataFrame, plot_labels: DataFrame, label_columns: Mapping[str, str]
) -> DataFrame:
    """Compute each sensor's hourly means, with one column per label in ``label_columns``."""
    values = get_distinct_values(readings, plot_labels, list(label_columns))
    hourly = values.withColumn("hour_start", tumbling_window_start("message_date"))
    return pivot_by_label(
        hourly, ["sensor_id", "hour_start"], "plot_label", "value", label_columns, avg
    )
