"""Run the weather jobs on a directory of input tables. Jobs that write use a new scratch path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.plans.weather import daily, hourly, wide
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.settings import DayRange
from sensorloom.sinks.table_set import Load, TableSet
from sensorloom.sources.tables import read_table

# Date range of the site's hourly weather export.
WEATHER_DAYS = DayRange(date(2021, 3, 1), date(2021, 9, 8))

# The first request day of the newer of two fetches.
NEWER_FETCH_START_DATE = date(2021, 9, 7)


def weather_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of hourly means per station, and read the files back."""
    polls = _read_polls(spark, data_dir)
    target = new_scratch_path(spark, "weather")
    return wide.write_hourly_wide(polls, target, WEATHER_DAYS).read("hourly")


def weather_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two successive fetches into an hourly table, and report what the second changed."""
    polls = _read_polls(spark, data_dir)
    is_newer = col("request_day") >= NEWER_FETCH_START_DATE
    tables = TableSet(spark, new_scratch_path(spark, "weather"), hourly.HOURLY_TABLES)
    first_load = Load("fetch", 1)
    second_load = Load("fetch", 2)
    hourly.merge_polls(tables, polls.where(~is_newer), first_load)
    hourly.merge_polls(tables, polls.where(is_newer), second_load)
    return hourly.build_merge_report(tables, second_load)


def weather_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station, metric and day requests must be fetched again."""
    return daily.request_coverage(_read_polls(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather per station and day."""
    return daily.daily_summary(_read_polls(spark, data_dir))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to six hours in the hourly series, and flag the filled hours."""
    return hourly.gap_filled_hours(_read_polls(spark, data_dir))


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_polls")
