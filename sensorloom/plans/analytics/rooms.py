"""Room condition reports: humidity, light, air quality and occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    inline,
    least,
    struct,
    when,
)

from sensorloom.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    epoch_seconds,
    minutes_interval,
    tumbling_window_start,
    seconds_between,
)
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.ordered import (
    assign_hour_blocks,
    collapse_runs,
    with_lead_columns,
)
from sensorloom.plans.analytics.values import (
    get_distinct_values,
    get_series_points,
    with_label,
)

SENSOR_KEYS = ["sensor_id"]
TIME = "message_date"

# A value is carried forward until the sensor's next one, for at most this many minutes.
MAX_HOLD_MINUTES = 120


def excursions(
    readings: DataFrame, plot_labels: DataFrame, low: float = 40, high: float = 60
) -> DataFrame:
    """Find episodes in which relative humidity stayed below ``low`` or above ``high``."""
    value = col("value")
    range_status = (
        when(value < low, "low").when(value > high, "high").otherwise("inside")
    )
    classified = get_series_points(readings, plot_labels, ["Humidity"]).withColumns(
        {"side": range_status, "least": value, "greatest": value}
    )
    aggregations = {"least": F.min, "greatest": F.max}
    episodes = collapse_runs(
        assign_hour_blocks(classified, TIME),
        SENSOR_KEYS,
        [TIME],
        same=["side"],
        summaries=aggregations,
    )
    extreme = when(col("side") == "low", col("least")).otherwise(col("greatest"))
    return episodes.where(col("side") != "inside").select(
        *SENSOR_KEYS,
        "first_time",
        "last_time",
        col("next_time").alias("ended_at"),
        "side",
        "point_count",
        extreme.alias("extreme_value"),
    )


def rolling_humidity(
    readings: DataFrame, plot_labels: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute humidity statistics over the last ``hours`` clock hours, for each hour with data.

    The window runs over hourly partial aggregates rather than individual readings.
    """
    hourly = (
        get_distinct_values(readings, plot_labels, ["Humidity"])
        .withColumn("hour_start", tumbling_window_start(TIME))
        .groupBy(*SENSOR_KEYS, "hour_start")
        .agg(
            count("*").alias("values"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    rolling_window = (
        Window.partitionBy(*SENSOR_KEYS)
        .orderBy(epoch_seconds("hour_start"))
        .rangeBetween(-(hours - 1) * SECONDS_PER_HOUR, Window.currentRow)
    )
    return hourly.select(
        *SENSOR_KEYS,
        "hour_start",
        F.sum("values").over(rolling_window).alias("value_count"),
        count("*").over(rolling_window).cast("int").alias("hours_covered"),
        F.min("least").over(rolling_window).alias("min_value"),
        F.max("greatest").over(rolling_window).alias("max_value"),
        (
            F.sum("total").over(rolling_window) / F.sum("values").over(rolling_window)
        ).alias("mean_value"),
    )


def compute_value_durations(
    readings: DataFrame, plot_labels: DataFrame, label: str
) -> DataFrame:
    """Compute how many ``hours`` each value of ``label`` was in effect per ``reading_day``.

    A sensor's last value has no duration and is dropped. Intervals that cross midnight are split
    between the two days.
    """
    with_next_time = with_lead_columns(
        assign_hour_blocks(get_series_points(readings, plot_labels, [label]), TIME),
        SENSOR_KEYS,
        TIME,
    )
    start = col(TIME)
    end = least(f"next_{TIME}", start + minutes_interval(MAX_HOLD_MINUTES))
    midnight = date_add(day_of(start), 1).cast("timestamp_ntz")

    def build_segment(segment_start: Column, segment_end: Column) -> Column:
        hours = (
            seconds_between(segment_start, segment_end).cast("double")
            / SECONDS_PER_HOUR
        )
        return struct(day_of(segment_start).alias("reading_day"), hours.alias("hours"))

    segments = array(
        build_segment(start, least(end, midnight)), build_segment(midnight, end)
    )
    durations = filter_not_null(with_next_time, f"next_{TIME}").select(
        *SENSOR_KEYS, "value", inline(segments)
    )
    return durations.where(col("hours") > 0)


def light_exposure(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Compute each light sensor's daily lux-hours and their running total."""
    daily = (
        compute_value_durations(readings, plot_labels, "Lux")
        .groupBy(*SENSOR_KEYS, "reading_day")
        .agg(
            F.sum("hours").alias("covered_hours"),
            F.sum(col("value") * col("hours")).alias("lux_hours"),
        )
    )
    cumulative_window = Window.partitionBy(*SENSOR_KEYS).orderBy("reading_day")
    return daily.withColumn(
        "total_lux_hours", F.sum("lux_hours").over(cumulative_window)
    )


def co2_exposure(
    readings: DataFrame,
    plot_labels: DataFrame,
    stuffy_ppm: float = 1000,
    poor_ppm: float = 1500,
) -> DataFrame:
    """Compute the time-weighted mean CO2 and the hours above each threshold per sensor and day."""
    ppm, hours = col("value"), col("hours")
    return (
        compute_value_durations(readings, plot_labels, "CO2")
        .groupBy(*SENSOR_KEYS, "reading_day")
        .agg(
            F.sum(hours).alias("covered_hours"),
            (F.sum(ppm * hours) / F.sum(hours)).alias("mean_ppm"),
            F.max(ppm).alias("peak_ppm"),
            F.sum(when(ppm > stuffy_ppm, hours).otherwise(0.0)).alias("stuffy_hours"),
            F.sum(when(ppm > poor_ppm, hours).otherwise(0.0)).alias("poor_hours"),
        )
    )


def use_sessions(
    readings: DataFrame, plot_labels: DataFrame, pause_minutes: int = 45
) -> DataFrame:
    """Group motion detections less than ``pause_minutes`` apart into occupancy sessions."""
    motion = with_label(readings, plot_labels, ["Motion"]).where(
        col("plot_value") == "1"
    )
    detections = motion.select(*SENSOR_KEYS, TIME).distinct()
    sessions = collapse_runs(
        assign_hour_blocks(detections, TIME),
        SENSOR_KEYS,
        [TIME],
        gap_below=minutes_interval(pause_minutes),
    )
    return sessions.select(
        *SENSOR_KEYS,
        col("first_time").alias("session_start"),
        col("last_time").alias("session_end"),
        col("point_count").alias("detections"),
    )
