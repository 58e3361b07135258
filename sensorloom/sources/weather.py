"""Read and parse weather polls. Each poll holds one value of one metric at one station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.functions.text import finite_or_null
from sensorloom.functions.times import parse_iso_timestamp
from sensorloom.operators.frames import empty_frame, filter_not_null, union_all
from sensorloom.schemas import string_struct
from sensorloom.sources.csv_files import (
    select_columns_by_header,
    read_csv_grouped_by_header,
)

SERIES_ROW_SCHEMA = string_struct(
    "device_guid", "time_text", "value_text", "source_file"
)

# Accepted headers (lowercased) for the time and station columns of a series file.
SERIES_HEADER_RENAMES = {
    **dict.fromkeys(["datetime", "time", "poll_time", "poll_time_stamp"], "time_text"),
    **dict.fromkeys(["station", "device_guid"], "device_guid"),
}


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add parsed ``poll_time`` and ``value`` columns, which are null for invalid input."""
    return polls.withColumns(
        {
            "poll_time": parse_iso_timestamp("poll_time_stamp"),
            "value": finite_or_null("var_value"),
        }
    )


def usable_polls(polls: DataFrame) -> DataFrame:
    """Return the polls with a valid timestamp and a finite value."""
    return filter_not_null(parse_polls(polls), "poll_time", "value")


def get_station_polls(
    polls: DataFrame, station: str, metrics: Sequence[str]
) -> DataFrame:
    """Return the valid polls for the given station and metrics."""
    condition = (col("device_guid") == station) & col("metric").isin(list(metrics))
    return usable_polls(polls.where(condition))


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read one metric's CSV files as :data:`SERIES_ROW_SCHEMA`, using each file's own header.

    Each file has a time column, one value column with any name, and an optional station column.
    """
    dfs = [empty_frame(spark, SERIES_ROW_SCHEMA)]
    for header, raw_df in read_csv_grouped_by_header(spark, [path]).items():
        renames = {
            column: SERIES_HEADER_RENAMES.get(column.lower(), "value_text")
            for column in header
        }
        if sorted(n for n in renames.values() if n != "device_guid") != [
            "time_text",
            "value_text",
        ]:
            raise ValueError(
                f"a series needs one time and one value, but {path} has {header}"
            )
        dfs.append(select_columns_by_header(raw_df, header, SERIES_ROW_SCHEMA, renames))
    return union_all(dfs)
