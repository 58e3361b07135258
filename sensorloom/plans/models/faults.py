"""Compute daily fault scores for each sensor relative to its own baseline.

Symptoms are measured in standard deviations to make them comparable; the maximum is the score.

* ``drift``: the day's values are above or below those predicted by a weather and time-of-day model
  fitted on the series' early baseline. Scaled by hour-to-hour change, which drift does not inflate.
* ``spike``: a single value is an outlier relative to the rest of its day.
* ``stuck``: more hours repeat the previous value exactly than is usual for the series.
* ``garbled``: more readings than usual are non-numeric.
* ``silence``: fewer messages arrive than on a typical day, up to the store's last day.
* ``weak_signal`` and ``low_voltage``: the status metric falls below that of a typical day.

A symptom is null if there is too little history or status data to score it. Readings with clock
faults are excluded. All windows run over one row per series and hour, or per sensor and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    median,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from sensorloom.functions.statistics import clamp
from sensorloom.functions.text import decimal_number
from sensorloom.functions.times import MINUTES_PER_DAY, day_of, tumbling_window_start
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.resample import fill_missing_periods
from sensorloom.plans.analytics.health import MAD_TO_SIGMA, daily_health
from sensorloom.plans.analytics.values import (
    SERIES_KEYS,
    deduplicate_readings,
    with_label,
)
from sensorloom.plans.models.clocks import drop_clock_faults
from sensorloom.plans.models.expectation import (
    build_weather_features,
    fit_expected_values,
)
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import GUID
from sensorloom.settings import SITE_STATION, DayRange

VALUE_SYMPTOMS = ("drift", "spike", "stuck", "garbled")
STATUS_SYMPTOMS = ("silence", "weak_signal", "low_voltage")
SENSOR_DAY_KEYS = ["sensor_id", "reading_day"]

# Minimum hours of data needed to establish a baseline for a series.
_MIN_HOURS = 24
# The baseline is the first third of a series, clamped to this range of hours. Its earliest hours
# set the reference level, so a sensor that drifts from the start is compared to its initial level.
_BASELINE_HOURS = (12, 168)
_LEVEL_HOURS = 48
# Typical peak deviation on a healthy day, in standard deviations.
_NORMAL_PEAK = 3.0
# Clamp rates this far from 0 and 1 so that a single unusual event is not flagged as a fault.
_RATE_MARGIN = 0.05
# Lower bounds on spread: this much daily variation is normal even for the most stable sensor.
_MIN_SIGNAL_SPREAD = 3.0
_MIN_VOLTAGE_SPREAD = 0.05
_MIN_MESSAGE_RATIO = 0.1


def fault_scores(
    readings: DataFrame,
    status: DataFrame,
    plot_labels: DataFrame,
    polls: DataFrame,
    station: str = SITE_STATION,
    threshold: float = 4.0,
) -> DataFrame:
    """Return symptom scores per sensor and day, with their maximum as ``fault_score``.

    Days scoring above ``threshold`` are flagged as ``suspect``, with the cause in ``main_symptom``.
    """
    symptoms = (*VALUE_SYMPTOMS, *STATUS_SYMPTOMS)
    hourly_df, day_range = drop_clock_faults(
        _aggregate_hourly_series(readings, plot_labels)
    )
    value_scores_df = _score_value_symptoms(
        _compute_daily_deviations(hourly_df, build_weather_features(polls, station))
    )
    daily_status_df = _build_daily_message_counts(hourly_df, day_range).join(
        daily_health(readings, status).drop("messages"), SENSOR_DAY_KEYS, "left"
    )
    all_scores_df = _score_status_symptoms(daily_status_df).join(
        value_scores_df, SENSOR_DAY_KEYS, "left"
    )
    scores = {name: clamp(col(name), 0.0, math.inf) for name in symptoms}
    top_symptom = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    is_suspect = top_symptom["score"] > threshold
    return all_scores_df.select(
        *SENSOR_DAY_KEYS,
        top_symptom["score"].alias("fault_score"),
        is_suspect.alias("suspect"),
        when(is_suspect, top_symptom["name"]).alias("main_symptom"),
        *(score.alias(f"{name}_score") for name, score in scores.items()),
    )


def _aggregate_hourly_series(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Aggregate by series and hour, counting unparseable values. Skip empty labels (padding)."""
    return (
        with_label(
            deduplicate_readings(readings), plot_labels.where(col("plot_label") != "")
        )
        .withColumns(
            {
                "value": decimal_number("plot_value"),
                "hour_start": tumbling_window_start("message_date"),
            }
        )
        .groupBy(*SERIES_KEYS, "hour_start")
        .agg(
            count("*").alias("readings"),
            count_distinct(GUID).alias("messages"),
            count_if(isnull("value")).alias("unreadable"),
            avg("value").alias("mean_value"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _compute_daily_deviations(hourly_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Compute daily deviations from the baseline, with each series' ``centre`` and ``sigma``."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = series_window.orderBy("hour_start")
    numbered_df = hourly_df.withColumns(
        {
            "nth": count("mean_value").over(ordered_window),
            "length": count("mean_value").over(series_window),
        }
    )
    in_baseline = col("nth") <= clamp(col("length") / 3, *_BASELINE_HOURS)
    min_value = col("least")
    max_value = col("greatest")
    expected = col("expected")
    residuals_df = fit_expected_values(
        numbered_df, weather_df, trains=in_baseline
    ).withColumns(
        {
            "repeats": (min_value == max_value)
            & (min_value == lag(max_value).over(ordered_window)),
            "change": F.abs(col("residual") - lag("residual").over(ordered_window)),
        }
    )
    initial_residual = when(in_baseline & (col("nth") <= _LEVEL_HOURS), col("residual"))
    # Binary (on/off) series have a median change of zero, so use half the mean change as a floor.
    sigma = greatest(
        MAD_TO_SIGMA * median("change").over(series_window) / math.sqrt(2),
        avg("change").over(series_window) / 2,
    )
    return (
        residuals_df.withColumn("centre", median(initial_residual).over(series_window))
        .withColumn("sigma", when(col("length") >= _MIN_HOURS, sigma))
        .groupBy(
            *SERIES_KEYS, day_of("hour_start").alias("reading_day"), "centre", "sigma"
        )
        .agg(
            median("residual").alias("level"),
            F.max(max_value - expected).alias("highest"),
            F.min(min_value - expected).alias("lowest"),
            count_if("repeats").alias("repeated_hours"),
            count("repeats").alias("hours"),
            F.sum("unreadable").alias("unreadable"),
            F.sum("readings").alias("readings"),
        )
    )


def _with_daily_variability(daily_df: DataFrame) -> DataFrame:
    """Add ``wander``, each label's normal day-to-day variability as a multiple of ``sigma``.

    Humidity fluctuates between days while temperature is stable. The estimate is the median across
    sensors of the dispersion of daily changes, which is robust to level shifts and steady drift.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    daily_change = col("level") - lag("level").over(
        series_window.orderBy("reading_day")
    )
    scaled_deviation = try_divide(
        F.abs(col("step") - median("step").over(series_window)), "sigma"
    )
    variability_df = (
        daily_df.withColumn("step", daily_change)
        .withColumn("scatter", scaled_deviation)
        .groupBy(*SERIES_KEYS)
        .agg((MAD_TO_SIGMA * median("scatter")).alias("wander"))
    )
    median_variability = greatest(percentile_approx("wander", 0.5), lit(1.0)).alias(
        "wander"
    )
    return lookup_join(
        daily_df,
        variability_df.groupBy("plot_label").agg(median_variability),
        ["plot_label"],
    )


def _score_value_symptoms(daily_df: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEYS)
    level = col("level")
    peak = try_divide(greatest(col("highest") - level, level - col("lowest")), "sigma")
    typical_peak = greatest(median(peak).over(series_window), lit(_NORMAL_PEAK))
    scored_df = _with_daily_variability(checkpoint(daily_df)).select(
        *SENSOR_DAY_KEYS,
        try_divide(F.abs(level - col("centre")) / col("wander"), "sigma").alias(
            "drift"
        ),
        (_NORMAL_PEAK * (peak / typical_peak - 1)).alias("spike"),
        _excess_rate("repeated_hours", "hours", series_window).alias("stuck"),
        _excess_rate("unreadable", "readings", series_window).alias("garbled"),
    )
    return scored_df.groupBy(*SENSOR_DAY_KEYS).agg(
        *(F.max(name).alias(name) for name in VALUE_SYMPTOMS)
    )


def _excess_rate(events_col: str, trials_col: str, series_window: WindowSpec) -> Column:
    """Return the z-score of a daily rate against the series median, capping sample size at 24."""
    rate = try_divide(events_col, trials_col)
    median_rate = median(rate).over(series_window)
    clamped_rate = clamp(median_rate, _RATE_MARGIN, 1 - _RATE_MARGIN)
    sample_size = least(col(trials_col), lit(24))
    return (rate - median_rate) * sqrt(
        sample_size / (clamped_rate * (1 - clamped_rate))
    )


def _build_daily_message_counts(hourly_df: DataFrame, day_range: DayRange) -> DataFrame:
    """Count daily ``messages`` from each sensor's first day through the last covered day."""
    hourly_counts_df = hourly_df.groupBy("sensor_id", "hour_start").agg(
        F.max("messages").alias("messages")
    )
    observed_row = struct(day_of("hour_start").alias("day"), "messages")
    end_sentinel = struct(
        date_sub(lit(day_range.end), 1).alias("day"), lit(0).alias("messages")
    )
    daily_counts_df = (
        hourly_counts_df.select("sensor_id", inline(array(observed_row, end_sentinel)))
        .groupBy("sensor_id", col("day").cast("timestamp_ntz").alias("day"))
        .agg(F.sum("messages").alias("messages"))
    )
    filled_df = fill_missing_periods(
        daily_counts_df, ["sensor_id"], "day", MINUTES_PER_DAY
    ).fillna({"messages": 0})
    return filled_df.withColumn("reading_day", day_of("day"))


def _score_status_symptoms(daily_status_df: DataFrame) -> DataFrame:
    """Score how far each status metric falls below its median over the sensor's reporting days."""
    sensor_window = Window.partitionBy("sensor_id")
    with_medians_df = daily_status_df.withColumns(
        {
            f"usual_{name}": median(when(col("messages") > 0, col(name))).over(
                sensor_window
            )
            for name in ("messages", "mean_signal", "min_voltage")
        }
    )

    def score_shortfall(name: str, min_spread: Column | float) -> Column:
        shortfall = col(f"usual_{name}") - col(name)
        spread = MAD_TO_SIGMA * median(
            when(col("messages") > 0, F.abs(shortfall))
        ).over(sensor_window)
        return shortfall / greatest(spread, lit(min_spread))

    # The first and last days may be partial; score the last only if an outage extends into it.
    is_ongoing_outage = (
        col("messages") + lag("messages").over(sensor_window.orderBy("day")) == 0
    )
    is_boundary_day = col("day").isin(
        F.min("day").over(sensor_window), F.max("day").over(sensor_window)
    )
    min_message_spread = greatest(col("usual_messages") * _MIN_MESSAGE_RATIO, lit(1.0))
    return with_medians_df.select(
        *SENSOR_DAY_KEYS,
        when(
            ~is_boundary_day | is_ongoing_outage,
            score_shortfall("messages", min_message_spread),
        ).alias("silence"),
        score_shortfall("mean_signal", _MIN_SIGNAL_SPREAD).alias("weak_signal"),
        score_shortfall("min_voltage", _MIN_VOLTAGE_SPREAD).alias("low_voltage"),
    )
