"""Pivot history pages into one wide table per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorloom.operators.frames import filter_by_network, filter_not_null
from sensorloom.operators.packed import explode_measurands
from sensorloom.operators.pivot import CELL_AGGREGATES, aggregate_numeric_cells
from sensorloom.plans.history.merge import build_merged_messages
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import DOUBLE, GUID, INT, LONG, STRING, struct, string_struct
from sensorloom.settings import ALL_DAYS, EXPORT_SETTINGS, DayRange, MessageSettings
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sinks.wide_tables import (
    CELL_KEY_SCHEMA,
    SENSOR_COLUMN,
    WIDE_TABLES,
    build_wide_table_lines,
)

_VALUE_PREFIXES = {"raw_data": "raw", "data_value": "value", "plot_value": "plot"}

SENSOR_ROWS_TABLE = Table(
    struct(
        CELL_KEY_SCHEMA,
        string_struct(*_VALUE_PREFIXES),
        data_message_guid=STRING,
        measurand_pos=INT,
        gateway_id=LONG,
        sensor_state=INT,
        signal_strength=DOUBLE,
        voltage=DOUBLE,
        battery=INT,
    ),
    "csv",
    folder_by=(SENSOR_COLUMN,),
    export=True,
)


def pivot_history(
    pages: DataFrame,
    device_lists: DataFrame,
    target: str,
    aggregate: str = "sum",
    settings: MessageSettings = EXPORT_SETTINGS,
    days: DayRange = ALL_DAYS,
) -> TableSet:
    """Merge, repair, explode and pivot one network's history, overwriting any existing output.

    Writes ``sensor_rows`` and ``wide_tables`` partitioned by sensor, plus ``cells``, the wide
    tables' data in long format. Values in the same cell are aggregated with ``aggregate``, one of
    ``CELL_AGGREGATES``, which is also the value column suffix (``raw_sum``, ``raw_mean``, ...).
    """
    if aggregate not in CELL_AGGREGATES:
        raise ValueError(
            f"aggregate must be one of {list(CELL_AGGREGATES)}, not {aggregate!r}"
        )
    value_columns = {
        source: f"{prefix}_{aggregate}" for source, prefix in _VALUE_PREFIXES.items()
    }
    cell_schema = struct(
        CELL_KEY_SCHEMA,
        **dict.fromkeys(value_columns.values(), DOUBLE),
        measurands=LONG,
    )
    cell_table = Table(cell_schema, export=True)
    tables = {
        "sensor_rows": SENSOR_ROWS_TABLE,
        "cells": cell_table,
        "wide_tables": WIDE_TABLES,
    }
    output = TableSet(pages.sparkSession, target, tables)

    merged = filter_by_network(
        build_merged_messages(pages, device_lists, days), settings.network_id
    )
    valid_messages = filter_not_null(
        merged, GUID, "sensor_name", "raw_data", "message_date"
    )
    with (
        staged(
            explode_measurands(valid_messages, settings).select(
                *SENSOR_ROWS_TABLE.schema.names
            )
        ) as rows,
        staged(
            aggregate_numeric_cells(
                rows, CELL_KEY_SCHEMA.names, value_columns, CELL_AGGREGATES[aggregate]
            )
        ) as cells,
    ):
        lines = build_wide_table_lines(cells, list(value_columns.values()))
        output.commit(
            replace={"sensor_rows": rows, "cells": cells, "wide_tables": lines}
        )
    return output
