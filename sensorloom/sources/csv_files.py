"""CSV readers and the library's CSV dialect, which round-trips every value.

Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved, quotes are
escaped by doubling, and quoted values may span multiple lines.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sensorloom.operators.frames import empty_frame, union_all
from sensorloom.runtime import files
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.schemas import STRING, struct, string_struct

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Spark reads "" as null unless nullValue is set to another string. This sentinel uses Unicode
# noncharacters and is never written.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": "\ufdd0null\ufdd0"}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

Header = tuple[str, ...]


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files that have a header row, matching columns to ``schema`` by position."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(paths)


def read_csv_grouped_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[Header, DataFrame]:
    """Recursively read the CSV files in ``paths`` into one DataFrame per distinct header.

    Each DataFrame has string columns in header order, followed by ``source_file``.
    """
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup="true")
    file_paths = sorted(map(unquote, listing_df.inputFiles()))
    files_by_header = defaultdict(list)
    for path, header in run_concurrently(
        spark, lambda path: _read_header(spark, path), file_paths
    ).items():
        if header:
            files_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", path))
    return {
        header: read_csv(
            spark,
            group_paths,
            string_struct(*(f"cell_{position}" for position in range(len(header)))),
        ).withColumn("source_file", col("_metadata.file_path"))
        for header, group_paths in files_by_header.items()
    }


def select_columns_by_header(
    df: DataFrame,
    header: Header,
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the ``schema`` columns found in ``header``, plus ``source_file``.

    ``df`` must be one of the DataFrames returned by :func:`read_csv_grouped_by_header`.
    """
    column_names = [(renames or {}).get(name, name) for name in header]
    typed_columns = (
        df[column_names.index(field.name)].try_cast(field.dataType).alias(field.name)
        for field in schema
        if field.name in column_names
    )
    return df.select(*typed_columns, "source_file")


def read_csv_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and union CSV files or directories, matching columns by name.

    Header names are mapped through ``renames`` and then matched to ``schema``. Unknown columns are
    dropped, values that fail to cast become null, and columns missing from every file are omitted.
    ``source_file`` holds each row's input path. Files with identical headers share one scan.
    """
    dfs_by_header = read_csv_grouped_by_header(spark, paths)
    if not dfs_by_header:
        return empty_frame(spark, struct(schema, source_file=STRING))
    return union_all(
        select_columns_by_header(dfs_by_header[header], header, schema, renames)
        for header in dfs_by_header
    )


def _read_header(spark: SparkSession, path: str) -> Header:
    return tuple(
        next(
            csv.reader(
                [files.read_first_line(spark, path).removeprefix(BYTE_ORDER_MARK)]
            )
        )
    )
