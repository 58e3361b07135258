"""Deploy a store to a new target and reset it. All operations are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit

from sensorloom import schemas
from sensorloom.functions.text import first_true_condition
from sensorloom.operators.frames import union_all, with_defaults
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import STRING, struct
from sensorloom.sinks.star import (
    FOREIGN_KEYS,
    LOAD_DETAILS,
    NAMED_DIMENSIONS,
    NUMERIC_ID_DIMENSIONS,
    StarStore,
    build_numeric_dimension_rows,
)
from sensorloom.sinks.table_set import Frames, Table

ORPHAN_TABLES = {
    "orphaned_readings": Table(struct(schemas.READINGS, reason=STRING)),
    "orphaned_status": Table(struct(schemas.READING_STATUS, reason=STRING)),
}


def create_tables(store: StarStore) -> None:
    """Create any missing star tables and record their schemas in the target."""
    store.create(*store.star_tables)


def load_tables(store: StarStore, source_tables: Frames) -> None:
    """Overwrite the store with the five stored input tables in ``source_tables``, parents first.

    Each child table is validated against its loaded parents. Rows that violate a foreign key are
    quarantined in ``ORPHAN_TABLES``, so the store must have been opened with those tables.
    """
    if missing := [name for name in store.star_tables if not store.exists(name)]:
        raise ValueError(f"create the tables before loading them; missing: {missing}")
    numeric_dims = {
        name: build_numeric_dimension_rows(source_tables["sensors"], name)
        for name in NUMERIC_ID_DIMENSIONS
    }
    store.commit(
        replace=numeric_dims
        | {dim.table: source_tables[dim.table] for dim in NAMED_DIMENSIONS}
    )

    is_valid = isnull("reason")
    readings = _flag_orphans(store, source_tables["readings"], "readings")
    valid_readings = with_defaults(
        readings.where(is_valid), dict.fromkeys(LOAD_DETAILS.names, lit(None))
    )
    store.commit(
        replace={
            "readings": valid_readings,
            "orphaned_readings": readings.where(~is_valid),
        }
    )

    with staged(
        _flag_orphans(store, source_tables["reading_status"], "reading_status")
    ) as status:
        status_tables = dict.fromkeys(store.status_tables, status.where(is_valid))
        store.commit(
            replace=status_tables | {"orphaned_status": status.where(~is_valid)}
        )


def empty_tables(store: StarStore) -> None:
    """Truncate the star tables, children first, so that readers never see orphaned rows."""
    for name in reversed(store.star_tables):
        store.empty(name)


def drop_tables(store: StarStore) -> None:
    """Drop the star tables, children first."""
    for name in reversed(store.star_tables):
        store.drop(name)


def count_table_rows(store: StarStore) -> DataFrame:
    """Reopen the store and return each star table's ``row_count``, or null for missing tables."""
    store = StarStore(store.spark, store.root)
    default_counts = array(
        *(
            F.struct(
                lit(name).alias("table_name"),
                lit(0 if store.exists(name) else None).cast("int").alias("rows"),
            )
            for name in store.star_tables
        )
    )
    row_markers = (
        store.read(name).select(lit(name).alias("table_name"), lit(1).alias("rows"))
        for name in store.star_tables
        if store.paths(name)
    )
    counts = union_all(
        [store.spark.range(1).select(inline(default_counts)), *row_markers]
    )
    return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))


def _flag_orphans(store: StarStore, df: DataFrame, table: str) -> DataFrame:
    """Add a ``reason`` column naming each row's first foreign key violation, if any."""
    columns, orphan_conditions = df.columns, {}
    for parent, join_keys in FOREIGN_KEYS[table].items():
        parent_keys = store.read(parent).select(
            *join_keys, lit(True).alias(f"_in_{parent}")
        )
        df = df.join(parent_keys, join_keys, "left")
        orphan_conditions[f"not_in_{parent}"] = col(f"_in_{parent}").isNull()
    return df.select(*columns, first_true_condition(orphan_conditions).alias("reason"))
