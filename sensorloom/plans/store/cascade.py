"""Cascading deletes and id updates across the star tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sensorloom.operators.dedupe import first_per_key
from sensorloom.operators.frames import union_all
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.runtime.scratch import checkpoint
from sensorloom.sinks.star import FOREIGN_KEYS, PRIMARY_KEYS, READING_KEY, StarStore

DIMENSIONS = tuple(table for table in PRIMARY_KEYS if table != "readings")


def delete_parents(
    store: StarStore,
    *,
    application_ids: Sequence[int] = (),
    network_ids: Sequence[int] = (),
    sensor_ids: Sequence[str] = (),
    data_types: Sequence[str] = (),
    plot_labels: Sequence[str] = (),
) -> DataFrame:
    """Cascade-delete applications, networks and sensors by id, types and labels by exact name."""
    filters = {
        "applications": ("application_id", application_ids),
        "networks": ("network_id", network_ids),
        "sensors": ("sensor_id", sensor_ids),
        "data_types": ("data_type", data_types),
        "plot_labels": ("plot_label", plot_labels),
    }
    conditions = {
        table: col(column).isin(list(values))
        for table, (column, values) in filters.items()
        if values
    }
    return cascade_delete(store, conditions)


def cascade_delete(store: StarStore, conditions: Mapping[str, Column]) -> DataFrame:
    """Delete the rows matching each table's condition, and all dependent rows, in one commit.

    Returns ``deleted_rows`` per ``table_name`` and ``row_key`` (the table's first column).
    Existing orphans are retained, and tables with no deletions are not rewritten.
    """
    if not conditions or not set(conditions) <= set(store.star_tables):
        raise ValueError(f"name rows to delete from some of {store.star_tables}")
    deleted_keys: dict[str, DataFrame] = {}
    remaining, reports = {}, []
    for table in store.star_tables:
        parent_keys = {
            name: deleted_keys[name]
            for name in FOREIGN_KEYS.get(table, ())
            if name in deleted_keys
        }
        if table not in conditions and not parent_keys:
            continue
        flagged = _flag_for_deletion(
            store.read(table), conditions.get(table, lit(False)), parent_keys
        )
        key_columns = _get_key_columns(table)
        deleted_counts = checkpoint(
            flagged.where("_doomed").groupBy(*key_columns).count()
        )
        reports.append(
            deleted_counts.groupBy(col(key_columns[0]).cast("string").alias("row_key"))
            .agg(F.sum("count").alias("deleted_rows"))
            .select(lit(table).alias("table_name"), "*")
        )
        if not deleted_counts.isEmpty():
            remaining[table] = flagged.where(~col("_doomed"))
            deleted_keys[table] = broadcast_if_small(
                deleted_counts.select(*key_columns)
            )
    store.commit(replace=remaining)
    return union_all(reports)


def remap_ids(
    store: StarStore, table: str, id_mapping: Mapping[int | str, int | str]
) -> None:
    """Update a dimension's ids and the foreign keys that reference them, in one commit.

    If a row's new id is already in use, the row is merged into the existing one.
    """
    if table not in DIMENSIONS:
        raise ValueError(f"only {DIMENSIONS} can be renumbered, not {table!r}")
    id_column, *attributes = store.tables[table].schema.names
    old_id = col(id_column)
    new_id = coalesce(
        *(when(old_id == old, new) for old, new in id_mapping.items()), old_id
    )
    remapped = store.read(table).withColumns(
        {id_column: new_id, "moved": new_id != old_id}
    )
    child_tables = {
        child: store.read(child).withColumn(id_column, new_id)
        for child, parents in FOREIGN_KEYS.items()
        if table in parents
    }
    deduplicated = first_per_key(remapped, [id_column], ["moved", *attributes])
    store.commit(replace={table: deduplicated, **child_tables})


def _get_key_columns(table: str) -> list[str]:
    """Return the key columns used to reference a table's rows."""
    return [PRIMARY_KEYS[table]] if table in DIMENSIONS else list(READING_KEY)


def _flag_for_deletion(
    df: DataFrame, condition: Column, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``_doomed``, true for rows that match the condition or reference a deleted parent."""
    should_delete = coalesce(condition, lit(False))
    for parent, keys in parent_keys.items():
        df = df.join(
            keys.withColumn(f"_lost_{parent}", lit(True)), keys.columns, "left"
        )
        should_delete |= col(f"_lost_{parent}").isNotNull()
    return df.withColumn("_doomed", should_delete)
