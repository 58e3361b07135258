"""Forecast each room's mean humidity one hour ahead.

A single linear model for all rooms predicts the change from the previous hour. Its features are
the humidity change between the last two hours, the change within the last hour, and time of day.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lead, lit, struct, when

from sensorloom.functions.statistics import clamp, cyclical_hour_features
from sensorloom.functions.times import (
    MINUTES_PER_HOUR,
    minutes_interval,
    timestamp_literal,
    tumbling_window_start,
)
from sensorloom.operators.frames import filter_not_null
from sensorloom.plans.analytics.values import get_distinct_values

FEATURES = ("momentum", "closing_offset", "cycle_sine", "cycle_cosine")

# Room humidity rarely changes by more than this many percentage points per hour. A larger step is
# a spike or a restart, which must not be extrapolated or allowed to dominate the fit.
MAX_STEP = 4.0

_RIDGE_PENALTY = 0.01


def build_forecast_features(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Build one feature row per sensor for each hour that follows an hour with readings.

    To avoid leakage, features use only data from before ``hour_start``. The target,
    ``actual_mean``, is null until the forecast hour has readings.
    """
    hourly_df = (
        get_distinct_values(readings, plot_labels, ["Humidity"])
        .withColumn("hour", tumbling_window_start("message_date"))
        .groupBy("sensor_id", "hour")
        .agg(
            avg("value").alias("mean"),
            F.max(struct("message_date", "value"))["value"].alias("closing_value"),
        )
    )
    mean = col("mean")
    features_df = hourly_df.select(
        "sensor_id",
        (col("hour") + minutes_interval(MINUTES_PER_HOUR)).alias("hour_start"),
        _adjacent_hour_mean(+1).alias("actual_mean"),
        mean.alias("previous_mean"),
        _zero_outlier_step(mean - _adjacent_hour_mean(-1)).alias("momentum"),
        _zero_outlier_step(col("closing_value") - mean).alias("closing_offset"),
    )
    return features_df.withColumns(cyclical_hour_features("hour_start"))


def train_forecaster(
    features_df: DataFrame, cutoff_date: date, model_path: str
) -> None:
    """Train in a single pass on rows before ``cutoff_date`` and save the model to a new path."""
    change = clamp(col("actual_mean") - col("previous_mean"), -MAX_STEP, MAX_STEP)
    labelled_df = filter_not_null(features_df, "actual_mean").where(
        col("hour_start") < timestamp_literal(cutoff_date)
    )
    train_df = labelled_df.select(*FEATURES, change.alias("change"))
    # An all-zero row acts as a no-change prior, so the model can be fitted even without history.
    prior_df = features_df.sparkSession.range(1).select(
        *(lit(0.0).alias(name) for name in train_df.columns)
    )
    regression = LinearRegression(
        labelCol="change", fitIntercept=False, regParam=_RIDGE_PENALTY, solver="normal"
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        regression,
    ]
    Pipeline(stages=stages).fit(train_df.unionByName(prior_df)).save(model_path)


def forecast(features_df: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``forecast_mean`` from a saved model, with the actual and previous means."""
    predictions_df = PipelineModel.load(model_path).transform(features_df)
    return predictions_df.select(
        "sensor_id",
        "hour_start",
        "actual_mean",
        "previous_mean",
        (col("previous_mean") + col("prediction")).alias("forecast_mean"),
    )


def _adjacent_hour_mean(offset: int) -> Column:
    """Return the mean of the next (+1) or previous (-1) clock hour, or null if it has no data."""
    ordered_window = Window.partitionBy("sensor_id").orderBy("hour")
    neighbour = lead(struct("hour", "mean"), offset).over(ordered_window)
    is_adjacent = neighbour["hour"] == col("hour") + minutes_interval(
        offset * MINUTES_PER_HOUR
    )
    return when(is_adjacent, neighbour["mean"])


def _zero_outlier_step(step: Column) -> Column:
    return when(F.abs(step) <= MAX_STEP, step).otherwise(0.0)
