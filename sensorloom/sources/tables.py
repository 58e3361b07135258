"""Readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.runtime import files
from sensorloom.schemas import INPUT_TABLES

STORED_TABLES = ("sensors", "data_types", "plot_labels", "readings", "reading_status")

_PAYLOAD_TABLES = ("webhook_posts", "history_pages")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Payload tables have few rows, but each is expensive to parse. A single file often has only one
    row group and would run as one task, so it is repartitioned across all cores. Directories are
    never repartitioned.
    """
    schema = INPUT_TABLES[name]
    path = table_path(data_dir, name)
    df = spark.read.schema(schema).parquet(path)
    if name in _PAYLOAD_TABLES and not files.is_directory(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism, schema.names[0])
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the input tables that make up the existing star schema, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
