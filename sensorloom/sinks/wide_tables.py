"""Build one wide CSV table per sensor, containing only that sensor's columns.

A DataFrame has a single schema, and pivoting all sensors together would need a column for every
sensor name. Instead, the header and data lines are rendered as strings in Spark and saved in a
single write partitioned by sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    to_csv,
    transform,
    try_element_at,
)

from sensorloom.functions.times import epoch_seconds, tumbling_window_start
from sensorloom.operators.frames import repartition_without_coalescing
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import LONG, STRING, TIMESTAMP, struct, string_struct
from sensorloom.sinks.table_set import Table
from sensorloom.sources.csv_files import WRITE_OPTIONS

SENSOR_COLUMN = "vendor_sensor_id"
TIME_COLUMN = "message_date"
PIVOT_KEY = ("data_type", "plot_label", "sensor_name")

# The columns that identify one cell of a wide table.
CELL_KEY_SCHEMA = struct(
    struct(vendor_sensor_id=LONG, message_date=TIMESTAMP), string_struct(*PIVOT_KEY)
)

WIDE_TABLES = Table(
    struct(line=STRING, vendor_sensor_id=LONG, part=LONG),
    "text",
    folder_by=(SENSOR_COLUMN, "part"),
    rebalance=False,
    export=True,
)

CELLS_PER_PART = 1_000_000


def build_wide_table_lines(
    cells_df: DataFrame,
    value_columns: Sequence[str],
    cells_per_part: int = CELLS_PER_PART,
) -> DataFrame:
    """Build the CSV lines of every sensor's table, ready to be written to ``WIDE_TABLES``.

    ``cells_df`` has one row per populated cell, keyed by ``CELL_KEY_SCHEMA``. Each table has a row
    per timestamp and a column per value column and pivot key, named
    ``value / data type / label / sensor name``; missing cells are null. Large tables are split at
    minute boundaries into consecutive parts of about ``cells_per_part`` cells, each with a header.
    """
    layout_df = _add_part_boundaries(
        checkpoint(_build_column_layout(cells_df)), cells_df, cells_per_part
    )
    lines_df = _build_header_lines(layout_df, value_columns).unionByName(
        _build_data_lines(cells_df, layout_df, value_columns)
    )
    return (
        repartition_without_coalescing(
            lines_df.withColumn("part", col("part").cast(LONG)), SENSOR_COLUMN, "part"
        )
        .sortWithinPartitions(SENSOR_COLUMN, "part", col(TIME_COLUMN).asc_nulls_first())
        .drop(TIME_COLUMN)
    )


def _build_column_layout(cells_df: DataFrame) -> DataFrame:
    """Compute each pivot key's position in its sensor's table, plus the table's key and cell counts."""
    sensor_window = Window.partitionBy(SENSOR_COLUMN)
    return (
        cells_df.groupBy(SENSOR_COLUMN, *PIVOT_KEY)
        .count()
        .select(
            SENSOR_COLUMN,
            *PIVOT_KEY,
            row_number().over(sensor_window.orderBy(*PIVOT_KEY)).alias("position"),
            count("*").over(sensor_window).cast("int").alias("width"),
            F.sum("count").over(sensor_window).alias("size"),
        )
    )


def _add_part_boundaries(
    layout_df: DataFrame, cells_df: DataFrame, cells_per_part: int
) -> DataFrame:
    """Add a ``cuts`` column with the start time, in epoch seconds, of each part after the first."""
    large_tables_df = layout_df.where(col("size") > cells_per_part).select(
        SENSOR_COLUMN
    )
    empty_array = array().cast("array<bigint>")
    if large_tables_df.isEmpty():
        return layout_df.withColumn("cuts", empty_array)
    minute_counts_df = (
        lookup_join(cells_df, large_tables_df, [SENSOR_COLUMN], "left_semi")
        .groupBy(
            SENSOR_COLUMN,
            epoch_seconds(tumbling_window_start(TIME_COLUMN, 1)).alias("start"),
        )
        .count()
    )
    cell_offset = F.sum("count").over(
        Window.partitionBy(SENSOR_COLUMN).orderBy("start")
    ) - col("count")
    later_parts_df = minute_counts_df.withColumn(
        "part", floor(cell_offset / cells_per_part)
    ).where(col("part") > 0)
    part_starts_df = later_parts_df.groupBy(SENSOR_COLUMN, "part").agg(
        F.min("start").alias("start")
    )
    boundaries_df = part_starts_df.groupBy(SENSOR_COLUMN).agg(
        collect_list("start").alias("cuts")
    )
    joined_df = layout_df.join(boundaries_df, SENSOR_COLUMN, "left").withColumn(
        "cuts", coalesce("cuts", empty_array)
    )
    return checkpoint(joined_df)


def _build_header_lines(
    layout_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    headers = _to_csv_line(
        *(concat_ws(" / ", lit(name), *PIVOT_KEY) for name in value_columns)
    )
    sorted_headers = sort_array(
        collect_list(F.struct("position", headers.alias("text")))
    )["text"]
    return (
        layout_df.groupBy(SENSOR_COLUMN, "cuts")
        .agg(concat_ws(",", lit(TIME_COLUMN), sorted_headers).alias("line"))
        .select(
            SENSOR_COLUMN,
            explode(sequence(lit(0), array_size("cuts"))).alias("part"),
            lit(None).cast("timestamp_ntz").alias(TIME_COLUMN),
            "line",
        )
    )


def _build_data_lines(
    cells_df: DataFrame, layout_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    values_by_position = map_from_entries(
        collect_list(F.struct("position", _to_csv_line(*value_columns)))
    )
    null_fields = lit("," * (len(value_columns) - 1))
    fields = transform(
        sequence(lit(1), "width"),
        lambda position: coalesce(try_element_at("present", position), null_fields),
    )
    preceding_boundaries = F.filter(
        "cuts", lambda boundary: boundary <= epoch_seconds(TIME_COLUMN)
    )
    return (
        cells_df.join(broadcast_if_small(layout_df), [SENSOR_COLUMN, *PIVOT_KEY])
        .groupBy(
            SENSOR_COLUMN,
            TIME_COLUMN,
            "width",
            array_size(preceding_boundaries).alias("part"),
        )
        .agg(values_by_position.alias("present"))
        .select(
            SENSOR_COLUMN,
            "part",
            TIME_COLUMN,
            concat_ws(",", _to_csv_line(TIME_COLUMN), fields).alias("line"),
        )
    )


def _to_csv_line(*fields: Column | str) -> Column:
    return to_csv(F.struct(*fields), WRITE_OPTIONS)
