"""Model the expected hourly value of each series from the weather and time of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from sensorloom.functions.statistics import cyclical_hour_features
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.operators.regression import with_linear_fit
from sensorloom.plans.analytics.outdoors import hourly_weather
from sensorloom.plans.analytics.values import SERIES_KEYS
from sensorloom.runtime.scratch import checkpoint

WEATHER_FEATURES = ("temperature", "solar")

# Solar radiation, temperature and time of day are collinear, so their weights need regularisation.
_SHRINKAGE = 0.05


def build_weather_features(polls: DataFrame, station: str) -> DataFrame:
    """Build hourly weather features, checkpointed for reuse and broadcast if small enough."""
    return broadcast_if_small(
        checkpoint(hourly_weather(polls, WEATHER_FEATURES, station))
    )


def fit_expected_values(
    hourly_df: DataFrame,
    weather_df: DataFrame,
    extra_features: Sequence[str] = (),
    trains: Column | None = None,
) -> DataFrame:
    """Fit a linear model per series and add ``expected``, ``residual`` and ``model`` columns.

    Training uses rows that have a non-null ``mean_value`` and satisfy the ``trains`` predicate.
    Missing weather features are imputed with their mean over the series.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    hour_features = cyclical_hour_features("hour_start")
    weather_means = {
        f"usual_{name}": coalesce(avg(name).over(series_window), lit(0.0))
        for name in WEATHER_FEATURES
    }
    imputed_weather = {
        name: coalesce(name, f"usual_{name}") for name in WEATHER_FEATURES
    }
    features_df = (
        hourly_df.join(weather_df, "hour_start", "left")
        .withColumns(weather_means)
        .withColumns(imputed_weather | hour_features)
    )
    feature_cols = [*extra_features, *imputed_weather, *hour_features]
    fitted_df = with_linear_fit(
        features_df,
        SERIES_KEYS,
        feature_cols,
        "mean_value",
        trains=trains,
        shrinkage=_SHRINKAGE,
    )
    return fitted_df.select(
        *hourly_df.columns,
        col("fitted").alias("expected"),
        (col("mean_value") - col("fitted")).alias("residual"),
        struct(
            "intercept", *(f"{name}_weight" for name in feature_cols), *weather_means
        ).alias("model"),
    )


def predict_expected_values(
    hourly_df: DataFrame, weather_df: DataFrame, extra_features: Sequence[str]
) -> DataFrame:
    """Predict ``expected`` for new hourly rows using the coefficients in their ``model`` column."""
    model = col("model")
    features = {
        **{name: col(name) for name in extra_features},
        **{name: coalesce(name, model[f"usual_{name}"]) for name in WEATHER_FEATURES},
        **cyclical_hour_features("hour_start"),
    }
    weighted_sum = sum(
        model[f"{name}_weight"] * value for name, value in features.items()
    )
    features_df = hourly_df.join(weather_df, "hour_start", "left")
    return features_df.select(
        *hourly_df.columns, (model["intercept"] + weighted_sum).alias("expected")
    )
