"""Readers for the legacy flat table of packed messages in each of its storage formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from sensorloom.operators.frames import with_defaults
from sensorloom.runtime import files
from sensorloom.runtime.scratch import materialize_to_parquet
from sensorloom.schemas import LEGACY_MESSAGES
from sensorloom.settings import MAIN_NETWORK
from sensorloom.sources.csv_files import read_csv_by_name
from sensorloom.sources.webhook import MESSAGE_FIELDS

SOURCE_FORMATS = ("parquet", "csv", "table")

# Maps vendor headers and spreadsheet index headers to the table's column names.
HEADER_RENAMES = {
    **{field: name for name, field in MESSAGE_FIELDS.items()},
    "battery": "battery_level",
    "sensorState": "sensor_state",
    "": "row_id",
    "Unnamed: 0": "row_id",
}


def read_legacy(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    network_id: int = MAIN_NETWORK,
) -> DataFrame:
    """Read the legacy table from Parquet files, a CSV export or a catalog table.

    Older exports lack the network and pending-change columns, which default to ``network_id``
    and ``"False"``. Messages in CSV files without an index get a ``row_id`` in read order.
    """
    if source_format == "parquet":
        df = spark.read.parquet(source)
    elif source_format == "csv":
        df = read_csv_by_name(spark, [source], LEGACY_MESSAGES, HEADER_RENAMES)
        if "row_id" not in df.columns and "data_message_guid" in df.columns:
            df = materialize_to_parquet(
                df.withColumn("row_id", monotonically_increasing_id())
            )
    elif source_format == "table":
        df = spark.read.table(source)
    else:
        raise ValueError(
            f"source format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    defaults = {"network_id": lit(network_id), "pending_change": lit("False")}
    return _conform_to_schema(with_defaults(df, defaults))


def read_sheets(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Union the sheets of a workbook directory, which has one CSV file or subdirectory per sheet.

    The unnamed index column becomes ``row_id``. Sheets may reuse index values, so
    ``source_file`` is kept to distinguish their rows.
    """
    if not files.is_directory(spark, workbook_dir):
        raise FileNotFoundError(f"no workbook folder at {workbook_dir}")
    df = read_csv_by_name(spark, [workbook_dir], LEGACY_MESSAGES, HEADER_RENAMES)
    return _conform_to_schema(df, "source_file")


def _conform_to_schema(df: DataFrame, *extra_columns: str) -> DataFrame:
    if "row_id" not in df.columns:
        raise ValueError(
            "the source has no row_id or index column to order its rows by"
        )
    padded_df = with_defaults(df, {name: lit(None) for name in LEGACY_MESSAGES.names})
    typed_columns = (col(field.name).cast(field.dataType) for field in LEGACY_MESSAGES)
    return padded_df.select(*typed_columns, *extra_columns)
