"""Export the legacy flat table as per-sensor files for single-sensor analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorloom.functions.text import strict_flag
from sensorloom.operators.frames import filter_by_network, filter_not_null
from sensorloom.operators.packed import explode_measurands
from sensorloom.operators.pivot import concat_text_cells
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import INT, LONG, STRING, TIMESTAMP, struct, string_struct
from sensorloom.settings import EXPORT_SETTINGS, PACKED_COLUMNS, MessageSettings
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sinks.wide_tables import (
    CELL_KEY_SCHEMA,
    SENSOR_COLUMN,
    WIDE_TABLES,
    build_wide_table_lines,
)

SENSOR_ROWS_TABLE = Table(
    struct(
        struct(row_id=LONG, measurand_pos=INT, vendor_sensor_id=LONG),
        struct(sensor_name=STRING, data_message_guid=STRING, message_date=TIMESTAMP),
        string_struct(*PACKED_COLUMNS.values()),
        pending_change=INT,
    ),
    "csv",
    folder_by=(SENSOR_COLUMN,),
    export=True,
)

_CELL_TEXT_COLUMNS = {
    "raw_data": "raw_text",
    "data_value": "value_text",
    "plot_value": "plot_text",
}
TEXT_PIVOT_TABLES = {
    "cells": Table(
        struct(CELL_KEY_SCHEMA, string_struct(*_CELL_TEXT_COLUMNS.values())),
        export=True,
    ),
    "wide_tables": WIDE_TABLES,
}


def sensor_rows(
    messages: DataFrame, settings: MessageSettings = EXPORT_SETTINGS
) -> DataFrame:
    """Repair and explode messages from one network's named sensors, keeping duplicates."""
    valid_messages = filter_not_null(
        filter_by_network(messages, settings.network_id),
        SENSOR_COLUMN,
        "sensor_name",
        "raw_data",
    )
    typed_messages = valid_messages.withColumn(
        "pending_change", strict_flag("pending_change").cast("int")
    )
    return explode_measurands(typed_messages, settings)


def export_per_sensor(
    messages: DataFrame, target: str, settings: MessageSettings = EXPORT_SETTINGS
) -> TableSet:
    """Write ``sensor_rows`` as CSV partitioned by sensor, overwriting any existing export."""
    output = TableSet(messages.sparkSession, target, {"sensor_rows": SENSOR_ROWS_TABLE})
    output.commit(replace={"sensor_rows": sensor_rows(messages, settings)})
    return output


def pivot_as_text(
    messages: DataFrame, target: str, settings: MessageSettings = EXPORT_SETTINGS
) -> TableSet:
    """Write a wide table per sensor, concatenating string values in the same cell.

    The ``cells`` table holds the same data in long format.
    """
    rows = sensor_rows(filter_not_null(messages, "message_date"), settings)
    output = TableSet(messages.sparkSession, target, TEXT_PIVOT_TABLES)
    with staged(
        concat_text_cells(
            rows, CELL_KEY_SCHEMA.names, _CELL_TEXT_COLUMNS, ["row_id", "measurand_pos"]
        )
    ) as cells:
        lines = build_wide_table_lines(cells, list(_CELL_TEXT_COLUMNS.values()))
        output.commit(replace={"cells": cells, "wide_tables": lines})
    return output
