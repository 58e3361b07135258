"""Import CSV files with vendor headers into the legacy flat table schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
)

from sensorloom.functions.text import (
    strip_non_alphanumeric,
    decimal_number,
    first_true_condition,
    whole_number,
)
from sensorloom.functions.times import message_time
from sensorloom.operators.frames import empty_frame, union_all, with_defaults
from sensorloom.plans.legacy.export import SENSOR_ROWS_TABLE, sensor_rows
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import LEGACY_MESSAGES, STRING, struct, string_struct
from sensorloom.settings import EXPORT_SETTINGS, MessageSettings
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.csv_files import (
    select_columns_by_header,
    read_csv_grouped_by_header,
)
from sensorloom.sources.legacy import HEADER_RENAMES
from sensorloom.sources.webhook import MESSAGE_FIELDS

_RAW_MESSAGE_SCHEMA = string_struct(*MESSAGE_FIELDS)
_LINEAGE_SCHEMA = string_struct("origin", "source_file")

IMPORT_TABLES = {
    "messages": Table(struct(LEGACY_MESSAGES, _LINEAGE_SCHEMA), export=True),
    "quarantined_rows": Table(
        struct(_RAW_MESSAGE_SCHEMA, _LINEAGE_SCHEMA, reason=STRING), export=True
    ),
    "sheets": Table(
        struct(SENSOR_ROWS_TABLE.schema, sheet=STRING), "csv", ("sheet",), export=True
    ),
}

_COLUMN_PARSERS = {
    **dict.fromkeys(
        ["vendor_sensor_id", "application_id", "network_id"],
        partial(whole_number, data_type="bigint"),
    ),
    **dict.fromkeys(["sensor_state", "battery_level"], whole_number),
    **dict.fromkeys(["signal_strength", "voltage"], decimal_number),
    "message_date": message_time,
}


def import_vendor_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_path: str,
    settings: MessageSettings = EXPORT_SETTINGS,
) -> TableSet:
    """Import files or directories, keyed by origin name, overwriting any previous import.

    Each file is parsed using its own header. Rows with a sensor name and raw data are cast to their
    column types, given a unique ``row_id`` and written otherwise unchanged to ``messages``, the
    source for the migration and export jobs. ``sheets`` is the per-sensor export of that table,
    partitioned by the alphanumeric characters of the sensor ID.
    """
    quarantine_rules = {
        "null_name": isnull("sensor_name"),
        "null_raw_data": isnull("raw_data"),
    }
    flagged_df = _read_raw_rows(spark, paths).withColumns(
        {
            "row_id": monotonically_increasing_id(),
            "reason": first_true_condition(quarantine_rules),
        }
    )
    output = TableSet(spark, output_path, IMPORT_TABLES)
    with staged(flagged_df) as staged_df:
        parsed_columns = {name: parse(name) for name, parse in _COLUMN_PARSERS.items()}
        messages_df = staged_df.where(isnull("reason")).withColumns(parsed_columns)
        sheet_name = strip_non_alphanumeric(col("vendor_sensor_id").cast("string"))
        output.commit(
            replace={
                "messages": messages_df,
                "quarantined_rows": staged_df.where(isnotnull("reason")),
                "sheets": sensor_rows(messages_df, settings).withColumn(
                    "sheet", sheet_name
                ),
            }
        )
    return output


def _read_raw_rows(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all rows as strings. A missing ``pending_change`` column defaults to "False"."""
    dfs = [empty_frame(spark, struct(_RAW_MESSAGE_SCHEMA, _LINEAGE_SCHEMA))]
    for origin, path in paths.items():
        for header, raw_df in read_csv_grouped_by_header(spark, [path]).items():
            defaults = {"origin": lit(origin), "pending_change": lit("False")}
            dfs.append(
                with_defaults(
                    select_columns_by_header(
                        raw_df, header, _RAW_MESSAGE_SCHEMA, HEADER_RENAMES
                    ),
                    defaults,
                )
            )
    return union_all(dfs)
