"""Import two-column weather CSV files into a polls table, loading or quarantining every line.

The files are partitioned as ``device_guid=<guid>/metric=<metric>``. One column has the header
``Datetime``; the other holds the value and may have any header. They can appear in either order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    when,
)

from sensorloom.functions.times import day_of, parse_iso_timestamp
from sensorloom.operators.frames import union_all
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import LONG, WEATHER_POLLS, struct, string_struct
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.csv_files import READ_OPTIONS
from sensorloom.sources.landed import path_below
from sensorloom.sources.weather import parse_polls

TIME_HEADING = "Datetime"
POLLS = "weather_polls"
QUARANTINE = "quarantined_lines"
FILES = "imported_files"

_SERIES_KEYS = ("device_guid", "metric")
_FILE_SCHEMA = string_struct(*_SERIES_KEYS, "source_file")
IMPORT_TABLES = {
    POLLS: Table(WEATHER_POLLS),
    QUARANTINE: Table(
        struct(
            _FILE_SCHEMA, string_struct("poll_time_stamp", "value_text"), rec_id=LONG
        )
    ),
    FILES: Table(_FILE_SCHEMA),
}


def import_series_files(spark: SparkSession, source_dir: str, target: str) -> TableSet:
    """Append files that have not been imported yet, identified by path relative to ``source_dir``.

    Lines with a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp are loaded as polls, with their position
    in the file as ``rec_id``. All other lines are quarantined.
    """
    output = TableSet(spark, target, IMPORT_TABLES)
    reader = spark.read.schema(string_struct("left", "right", *_SERIES_KEYS)).options(
        **READ_OPTIONS
    )
    raw_rows = reader.csv(source_dir, header=False).withColumn(
        "source_file", path_below(spark, source_dir)
    )
    # Each file is read by a single task, so its lines get consecutive ids starting at the header.
    numbered = raw_rows.fillna("", _SERIES_KEYS).withColumn(
        "number", monotonically_increasing_id()
    )
    imported_files = broadcast_if_small(output.read(FILES).select("source_file"))

    with staged(numbered.join(imported_files, "source_file", "left_anti")) as new_rows:
        timestamp_on_right = min_by("right", "number").eqNullSafe(TIME_HEADING)
        headers = new_rows.groupBy(*_FILE_SCHEMA.names).agg(
            F.min("number").alias("header_number"),
            timestamp_on_right.alias("time_is_right"),
        )
        left = col("left")
        right = col("right")
        is_swapped = col("time_is_right")
        lines = lookup_join(
            new_rows, headers.drop(*_SERIES_KEYS), ["source_file"], "inner"
        ).select(
            *_FILE_SCHEMA.names,
            (col("number") - col("header_number")).alias("rec_id"),
            when(is_swapped, right).otherwise(left).alias("poll_time_stamp"),
            when(is_swapped, left).otherwise(right).alias("value_text"),
        )
        typed = lines.where(col("rec_id") > 0).withColumns(
            {
                "request_day": day_of(parse_iso_timestamp("poll_time_stamp")),
                "var_value": col("value_text").try_cast("double"),
            }
        )
        is_valid = isnotnull("request_day")
        output.commit(
            append={
                POLLS: typed.where(is_valid),
                QUARANTINE: typed.where(~is_valid),
                FILES: headers,
            }
        )
    return output


def summarise_import(tables: TableSet) -> DataFrame:
    """Return loaded and quarantined counts, time range and value stats per station and metric."""
    lines = union_all(
        [parse_polls(tables.read(POLLS)), *map(tables.read, (QUARANTINE, FILES))]
    )
    return lines.groupBy(*_SERIES_KEYS).agg(
        count("poll_time").alias("loaded_rows"),
        (count("rec_id") - count("poll_time")).alias("quarantined_rows"),
        count_distinct("poll_time").alias("distinct_times"),
        F.min("poll_time").alias("first_time"),
        F.max("poll_time").alias("last_time"),
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
    )
