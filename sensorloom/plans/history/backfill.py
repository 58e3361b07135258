"""Backfill the star store with messages that the webhook missed or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sensorloom.operators.frames import filter_by_network
from sensorloom.plans.history.merge import MERGED_MESSAGE_SCHEMA, build_merged_messages
from sensorloom.plans.store.load import load_or_quarantine
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import INT, LONG, STRING, struct
from sensorloom.settings import ALL_DAYS, LOAD_SETTINGS, DayRange, MessageSettings
from sensorloom.sinks.star import StarStore
from sensorloom.sinks.table_set import Table
from sensorloom.sources.history import FETCH_ORDER

QUARANTINE = "quarantined_records"
QUARANTINE_TABLE = Table(
    struct(MERGED_MESSAGE_SCHEMA, page_id=LONG, record_pos=INT, reason=STRING)
)


def backfill(
    pages: DataFrame,
    device_lists: DataFrame,
    target_path: str,
    settings: MessageSettings = LOAD_SETTINGS,
    day_range: DayRange = ALL_DAYS,
) -> StarStore:
    """Load the network's history messages missing from the store, and quarantine invalid ones.

    History records have no pending flag, so ``pending_change`` is set to false.
    """
    store = StarStore(pages.sparkSession, target_path, {QUARANTINE: QUARANTINE_TABLE})
    merged = filter_by_network(
        build_merged_messages(pages, device_lists, day_range), settings.network_id
    )
    status_columns = {"battery_level": col("battery"), "pending_change": lit(False)}
    with staged(merged.withColumns(status_columns)) as messages:
        load_or_quarantine(store, messages, FETCH_ORDER, settings, QUARANTINE)
    return store
