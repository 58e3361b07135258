"""Impute missing sensor readings during long outages.

Each series is modelled from its peers (other sensors on the same network with the same label),
the weather and the time of day. The residuals just before and after an outage are interpolated
across it, decaying according to the series' residual autocorrelation. Windows run over
observed hours only; the hours of a single long outage are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    median,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from sensorloom.functions.statistics import clamp
from sensorloom.functions.times import (
    MINUTES_PER_HOUR,
    SECONDS_PER_HOUR,
    day_of,
    minutes_interval,
    seconds_between,
    in_day_range,
)
from sensorloom.operators.frames import repeat_rows, filter_not_null
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.plans.analytics.values import SERIES_KEYS, aggregate_hourly_means
from sensorloom.plans.models.clocks import drop_clock_faults
from sensorloom.plans.models.expectation import (
    build_weather_features,
    fit_expected_values,
    predict_expected_values,
)
from sensorloom.runtime.scratch import checkpoint
from sensorloom.settings import SITE_STATION

# A gap is an outage if it exceeds this multiple of the series' median reporting interval.
OUTAGE_FACTOR = 3

_PEER_GROUP_KEYS = ["network_id", "plot_label", "hour_start"]
# Clamp z-scores to this magnitude so that a peer's spikes do not propagate to other sensors.
_MAX_ANOMALY = 3.0
_MAX_AUTOCORRELATION = 0.99


def outage_estimates(
    readings: DataFrame,
    sensors: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
) -> DataFrame:
    """Return one ``estimated_value`` per series and outage hour, clamped to the series' range.

    ``outage_hours`` is the number of missing hours, ``peer_count`` the number of peers that
    reported in the hour, and ``expected_error`` the estimate's standard error. Ongoing outages
    extend to the site's latest hour. Readings with clock faults never start or end an outage.
    """
    hourly_df, day_range = drop_clock_faults(
        aggregate_hourly_means(readings, plot_labels).drop("value_count")
    )
    observed_df = checkpoint(_with_anomaly_score(hourly_df, sensors))
    agg_exprs = F.sum("anomaly").alias("group_total"), count("*").alias("group_size")
    group_totals_df = (
        filter_not_null(observed_df, "anomaly", "network_id")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(*agg_exprs)
    )
    peer_groups_df = broadcast_if_small(checkpoint(group_totals_df))
    weather_df = build_weather_features(polls, station)

    latest_hour = (
        observed_df.where(in_day_range(day_of("hour_start"), day_range))
        .select(F.max("hour_start"))
        .scalar()
    )
    fitted_df = fit_expected_values(
        _with_peer_stats(observed_df, peer_groups_df), weather_df, ["peer_anomaly"]
    )
    outages_df = _find_outages(
        fitted_df, latest_hour + minutes_interval(MINUTES_PER_HOUR)
    )

    hours_since_prev = col("_step") + 1
    missing_hours_df = repeat_rows(
        outages_df, "outage_hours", "_step", spread=True
    ).withColumns(
        {
            "hour_start": col("hour_start")
            + minutes_interval(hours_since_prev * MINUTES_PER_HOUR),
            "anomaly": lit(None),
        }
    )
    correction, variance_ratio = _interpolate_ar1_error(
        hours_since_prev, col("outage_hours") + 1 - hours_since_prev
    )
    estimate = clamp(col("expected") + correction, col("least"), col("greatest"))
    return predict_expected_values(
        _with_peer_stats(missing_hours_df, peer_groups_df), weather_df, ["peer_anomaly"]
    ).select(
        *SERIES_KEYS,
        "hour_start",
        estimate.alias("estimated_value"),
        (col("model_error") * sqrt(variance_ratio)).alias("expected_error"),
        "outage_hours",
        "peer_count",
    )


def _with_anomaly_score(hourly_df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``network_id`` and ``anomaly``, each hour's clamped z-score within its series."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    value = col("mean_value")
    z_score = try_divide(
        value - avg(value).over(series_window), stddev_pop(value).over(series_window)
    )
    scored_df = hourly_df.withColumn(
        "anomaly", clamp(z_score, -_MAX_ANOMALY, _MAX_ANOMALY)
    )
    return scored_df.join(
        sensors.select("sensor_id", "network_id"), "sensor_id", "left"
    )


def _with_peer_stats(hourly_df: DataFrame, peer_groups_df: DataFrame) -> DataFrame:
    """Add the number of peers reporting in each hour and their mean anomaly score.

    Subtracting each sensor's own score from its group total avoids a pairwise self-join.
    """
    peer_count = coalesce("group_size", lit(0)) - isnotnull("anomaly").cast("int")
    peer_total = col("group_total") - coalesce("anomaly", lit(0.0))
    return hourly_df.join(peer_groups_df, _PEER_GROUP_KEYS, "left").select(
        *hourly_df.columns,
        peer_count.alias("peer_count"),
        when(peer_count > 0, peer_total / peer_count)
        .otherwise(0.0)
        .alias("peer_anomaly"),
    )


def _find_outages(fitted_df: DataFrame, end_time: Column) -> DataFrame:
    """Return one row per outage with its imputation inputs, timestamped at the preceding hour."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("hour_start")
    next_hour = coalesce(lead("hour_start").over(ordered_window), col("end"))
    gaps_df = fitted_df.withColumn("end", end_time).withColumns(
        {
            "gap": seconds_between("hour_start", next_hour).cast("double")
            / SECONDS_PER_HOUR,
            "residual_after": lead("residual").over(ordered_window),
        }
    )
    residual = col("residual")
    next_residual = col("residual_after")
    median_interval = median(when(next_residual.isNotNull(), col("gap"))).over(
        series_window
    )
    autocorrelation = try_divide(
        F.sum(residual * next_residual).over(series_window),
        F.sum(residual**2).over(series_window),
    )
    hourly_autocorrelation = F.pow(
        greatest(autocorrelation, lit(0.0)), 1 / median_interval
    )
    gap_stats_df = gaps_df.select(
        *SERIES_KEYS,
        "network_id",
        "hour_start",
        "model",
        residual,
        next_residual,
        (col("gap") - 1).cast("bigint").alias("outage_hours"),
        (col("gap") > OUTAGE_FACTOR * median_interval).alias("is_outage"),
        least(hourly_autocorrelation, lit(_MAX_AUTOCORRELATION)).alias("persistence"),
        sqrt(avg(residual**2).over(series_window)).alias("model_error"),
        F.min("mean_value").over(series_window).alias("least"),
        F.max("mean_value").over(series_window).alias("greatest"),
    )
    return gap_stats_df.where("is_outage")


def _interpolate_ar1_error(
    hours_since_prev: Column, hours_until_next: Column
) -> tuple[Column, Column]:
    """Return an AR(1) error's conditional mean and variance ratio given the boundary residuals."""
    autocorrelation = col("persistence")
    next_residual = col("residual_after")
    prev_decay = autocorrelation**hours_since_prev
    next_decay = when(next_residual.isNull(), 0.0).otherwise(
        autocorrelation**hours_until_next
    )
    denominator = 1 - (prev_decay * next_decay) ** 2
    prev_term = prev_decay * (1 - next_decay**2) * col("residual")
    next_term = next_decay * (1 - prev_decay**2) * coalesce(next_residual, lit(0.0))
    return (prev_term + next_term) / denominator, (1 - prev_decay**2) * (
        1 - next_decay**2
    ) / denominator
