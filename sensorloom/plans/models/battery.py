"""Forecast the remaining battery life of each sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regr_slope,
    when,
)

from sensorloom.functions.times import SECONDS_PER_DAY, seconds_between
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.ordered import assign_hour_blocks, with_lead_columns
from sensorloom.plans.store.status import join_status_to_readings
from sensorloom.runtime.scratch import checkpoint

TIME = "message_date"

# A level increase of more than this many points indicates a battery replacement.
BATTERY_REPLACEMENT_THRESHOLD = 20
_MIN_POINTS = 10
_MIN_DRAIN_RATE = 0.001


def battery_forecasts(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Fit a linear trend to the levels of each sensor's current battery and extrapolate to zero."""
    level = col("level")
    age_days = seconds_between("fitted_from", TIME).cast("double") / SECONDS_PER_DAY
    slope = when(F.min(level) < F.max(level), regr_slope(level, age_days)).otherwise(
        0.0
    )
    drain_rate = col("drain_per_day")
    days_left = when(
        drain_rate > _MIN_DRAIN_RATE, greatest("level_now", lit(0.0)) / drain_rate
    )
    return (
        _get_current_battery_levels(readings, status)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("point_count"),
            F.min(TIME).alias("fitted_from"),
            (0.0 - slope).alias("drain_per_day"),
            (avg(level) + slope * (F.max(age_days) - avg(age_days))).alias("level_now"),
        )
        .where(col("point_count") >= _MIN_POINTS)
        .withColumn("days_left", days_left)
        .drop("level_now")
    )


def _get_current_battery_levels(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Return one ``level`` per sensor and timestamp since the last replacement (``fitted_from``)."""
    levels_df = checkpoint(
        join_status_to_readings(readings, filter_not_null(status, "battery_level"))
        .groupBy("sensor_id", TIME)
        .agg(F.max("battery_level").cast("double").alias("level"))
    )
    replaced_at = when(
        col("next_level") - col("level") > BATTERY_REPLACEMENT_THRESHOLD,
        col(f"next_{TIME}"),
    )
    start_times_df = (
        with_lead_columns(
            assign_hour_blocks(levels_df, TIME), ["sensor_id"], TIME, ["level"]
        )
        .groupBy("sensor_id")
        .agg(coalesce(F.max(replaced_at), F.min(TIME)).alias("fitted_from"))
    )
    return lookup_join(levels_df, start_times_df, ["sensor_id"], "inner").where(
        col(TIME) >= col("fitted_from")
    )
