"""Per-room linear regression of indoor temperature on outdoor temperature and solar radiation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, sqrt, when

from sensorloom.functions.statistics import correlation
from sensorloom.functions.times import timestamp_literal
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.regression import with_linear_fit
from sensorloom.plans.analytics.outdoors import hourly_weather
from sensorloom.plans.analytics.values import aggregate_hourly_means
from sensorloom.settings import SITE_STATION

FEATURES = ("temperature", "solar")

_MIN_TRAINING_HOURS = 12
# Above this correlation the two features are collinear and their weights are not identifiable.
_MAX_CORRELATION = 0.999
# Tolerance for floating-point rounding error between means of identical values.
_EPSILON = 1e-12


def temperature_fits(
    readings: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    test_start_date: date,
    station: str = SITE_STATION,
) -> DataFrame:
    """Fit a model per room on the hours before ``test_start_date`` and compute RMSE on the rest.

    Rooms are excluded if their training data is insufficient to estimate both weights.
    """
    weather = filter_not_null(hourly_weather(polls, FEATURES, station), *FEATURES)
    samples = lookup_join(
        aggregate_hourly_means(readings, plot_labels, ["Celsius"]),
        weather,
        ["hour_start"],
        "inner",
    )
    is_train = col("hour_start") < timestamp_literal(test_start_date)
    feature_corr = correlation(
        *(when(is_train, col(name)) for name in FEATURES), _EPSILON
    )
    test_error = when(~is_train, col("mean_value") - col("fitted"))
    coefficients = ["intercept", *(f"{name}_weight" for name in FEATURES)]
    return (
        with_linear_fit(samples, ["sensor_id"], FEATURES, "mean_value", trains=is_train)
        .groupBy("sensor_id")
        .agg(
            count_if(is_train).alias("train_hours"),
            count_if(~is_train).alias("test_hours"),
            *(F.max(name).alias(name) for name in coefficients),
            sqrt(avg(test_error * test_error)).alias("test_rmse"),
            (F.abs(feature_corr) < _MAX_CORRELATION).alias("determined"),
        )
        .where(col("determined") & (col("train_hours") >= _MIN_TRAINING_HOURS))
        .drop("determined")
    )
