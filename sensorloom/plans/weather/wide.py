"""Wide tables of the seven weather metrics, as period means or joined on exact timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from sensorloom.functions.text import matching_or_null
from sensorloom.functions.times import in_day_range
from sensorloom.operators.frames import filter_not_null, union_all
from sensorloom.operators.pivot import pivot_by_label
from sensorloom.operators.resample import fill_missing_periods, aggregate_period_means
from sensorloom.operators.series_join import outer_join_series
from sensorloom.schemas import DOUBLE, STRING, TIMESTAMP, WEATHER_POLLS, struct
from sensorloom.settings import ALL_DAYS, WEATHER_METRICS, DayRange
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.weather import SERIES_ROW_SCHEMA, read_series, parse_polls

_METRIC_COLUMNS = dict.fromkeys(WEATHER_METRICS, DOUBLE)

HOURLY_WIDE_TABLES = {
    "hourly": Table(
        struct(device_guid=STRING, hour_start=TIMESTAMP, **_METRIC_COLUMNS),
        "csv",
        export=True,
    ),
    "polls_with_invalid_stamp": Table(WEATHER_POLLS),
}


def pivot_hourly_means(
    polls: DataFrame, days: DayRange = ALL_DAYS, period_minutes: int = 60
) -> DataFrame:
    """Return arithmetic means with one row per station and period and one column per metric.

    Each metric covers the periods from its first poll to its last, including empty ones. Periods
    outside every metric's range are omitted.
    """
    series_keys = ["device_guid", "metric"]
    # Valid timestamp strings sort chronologically, so the filter can be pushed down to the scan.
    filtered = polls.where(
        col("metric").isin(*WEATHER_METRICS) & in_day_range("poll_time_stamp", days)
    )
    parsed = filter_not_null(parse_polls(filtered), "poll_time")
    means = aggregate_period_means(
        parsed, series_keys, "poll_time", "value", period_minutes
    )
    # With a bounded range, one shuffle by station serves both the gap filling and the pivot.
    # Otherwise a bad clock can create a gap of centuries, which must be distributed across tasks.
    by_station = means.repartition("device_guid")
    grid = fill_missing_periods(
        by_station, series_keys, "hour_start", period_minutes, spread=not days.is_closed
    )
    columns = {metric: metric for metric in WEATHER_METRICS}
    return pivot_by_label(
        grid, ["device_guid", "hour_start"], "metric", "mean_value", columns
    )


def write_hourly_wide(
    polls: DataFrame, target: str, days: DayRange = ALL_DAYS, period_minutes: int = 60
) -> TableSet:
    """Write ``pivot_hourly_means`` output as CSV, and quarantine polls with invalid timestamps."""
    output = TableSet(polls.sparkSession, target, HOURLY_WIDE_TABLES)
    output.commit(
        replace={
            "hourly": pivot_hourly_means(polls, days, period_minutes),
            "polls_with_invalid_stamp": parse_polls(polls).where(isnull("poll_time")),
        }
    )
    return output


def join_series_files(
    spark: SparkSession, paths: Mapping[str, str], target: str
) -> TableSet:
    """Outer join per-metric CSV series on station and exact timestamp, and write the result as CSV.

    There is no resampling: every timestamp is kept, and duplicate join keys fan out. Files without
    a station are treated as the same station. Lines with unparseable timestamps are quarantined.
    """
    poll_time = matching_or_null("time_text", "[0-9]{4}-[0-9]{2}-[0-9]{2}.*").try_cast(
        "timestamp_ntz"
    )
    lines_by_metric = {
        metric: read_series(spark, path).withColumns(
            {"metric": lit(metric), "poll_time": poll_time}
        )
        for metric, path in paths.items()
    }
    value = col("value_text").try_cast("double")
    series = {
        m: filter_not_null(df, "poll_time").withColumn(m, value)
        for m, df in lines_by_metric.items()
    }
    schema = struct(
        device_guid=STRING, poll_time=TIMESTAMP, **dict.fromkeys(paths, DOUBLE)
    )
    tables = {
        "joined": Table(schema, "csv", export=True),
        "quarantined_lines": Table(
            struct(SERIES_ROW_SCHEMA, metric=STRING), export=True
        ),
    }
    output = TableSet(spark, target, tables)
    output.commit(
        replace={
            "joined": outer_join_series(series, ["device_guid", "poll_time"]),
            "quarantined_lines": union_all(lines_by_metric.values()).where(
                isnull("poll_time")
            ),
        }
    )
    return output
