"""Idempotent upserts into tables that have one row per key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from sensorloom.sinks.table_set import Frames, Load, TableSet

log = logging.getLogger(__name__)


def upsert(
    table_set: TableSet,
    name: str,
    updates_df: DataFrame,
    load: Load,
    also_append: Frames | None = None,
) -> None:
    """Upsert ``updates_df`` into a table that defines ``combine``, skipping committed loads.

    The updates are reduced to one row per key and appended without reading existing data. They
    are merged with existing rows that have the same key when the table is read or compacted.
    """
    if table_set.has_load(load):
        log.warning("%s already has %s; nothing was merged", table_set.root, load)
        return
    combined_df = table_set.tables[name].combine(updates_df)
    table_set.commit(append={name: combined_df, **(also_append or {})}, load=load)
