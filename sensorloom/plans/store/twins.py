"""Deduplicate dimension rows by name, ignoring case and leading or trailing spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from sensorloom.functions.text import normalize_name
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.runtime.scratch import checkpoint
from sensorloom.sinks.star import NAMED_DIMENSIONS, NamedDimension, StarStore


def find_duplicate_dimension_rows(
    df: DataFrame, dimension: NamedDimension
) -> DataFrame:
    """Return the ids of rows with duplicate names, with each group's lowest id as ``kept_id``."""
    keyed = filter_not_null(df, dimension.name_column).select(
        dimension.id_column, normalize_name(dimension.name_column).alias("_key")
    )
    duplicate_keys = (
        keyed.groupBy("_key")
        .agg(F.min(dimension.id_column).alias("kept_id"), count("*").alias("_rows"))
        .where(col("_rows") > 1)
    )
    return lookup_join(keyed, duplicate_keys, ["_key"], "inner").select(
        dimension.id_column, "kept_id"
    )


def merge_duplicate_dimension_rows(store: StarStore) -> DataFrame:
    """Merge duplicates into the row with the lowest id and update foreign keys, in one commit.

    Returns the ``reading_id`` of every reading that was updated.
    """

    def build_id_mapping(dimension: NamedDimension) -> DataFrame | None:
        duplicates = find_duplicate_dimension_rows(
            store.read(dimension.table), dimension
        )
        id_mapping = checkpoint(
            duplicates.where(col(dimension.id_column) != col("kept_id"))
        )
        return None if id_mapping.isEmpty() else broadcast_if_small(id_mapping)

    merged_tables = {}
    readings = store.read("readings").withColumn("repointed", lit(False))
    for dimension, id_mapping in run_concurrently(
        store.spark, build_id_mapping, NAMED_DIMENSIONS
    ).items():
        if id_mapping is None:
            continue
        table = dimension.table
        id_column = dimension.id_column
        merged_tables[table] = store.read(table).join(
            id_mapping, id_column, "left_anti"
        )
        updates = {
            id_column: coalesce("kept_id", id_column),
            "repointed": col("repointed") | isnotnull("kept_id"),
        }
        readings = (
            readings.join(id_mapping, id_column, "left")
            .withColumns(updates)
            .drop("kept_id")
        )
    if merged_tables:
        store.commit(replace={**merged_tables, "readings": readings})
    return readings.where("repointed").select("reading_id")
