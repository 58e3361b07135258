"""Migrate legacy messages from the flat table or workbook sheets into a star schema store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from sensorloom.functions.text import loose_flag, strict_flag
from sensorloom.plans.store.load import LOAD_LOG, LOAD_LOG_TABLE, load_or_quarantine
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import LEGACY_MESSAGES, STRING, struct
from sensorloom.settings import LOAD_SETTINGS, MessageSettings, RepairOrder
from sensorloom.sinks.star import StarStore
from sensorloom.sinks.table_set import Table
from sensorloom.sources.legacy import read_sheets

BULK_SETTINGS = MessageSettings(network_id=None, repair_order=RepairOrder.NONE)
SHEET_SETTINGS = MessageSettings(
    network_id=None, repair_order=RepairOrder.AIR_QUALITY_FIRST
)

ROW_QUARANTINE = "quarantined_rows"
SHEET_QUARANTINE = "quarantined_sheet_rows"

# pending_text preserves the raw flag string, regardless of how pending_change was parsed.
_REJECTED_ROW_SCHEMA = struct(LEGACY_MESSAGES, pending_text=STRING, reason=STRING)
QUARANTINE_TABLES = {
    ROW_QUARANTINE: Table(_REJECTED_ROW_SCHEMA),
    SHEET_QUARANTINE: Table(struct(_REJECTED_ROW_SCHEMA, source_file=STRING)),
}


def migrate(
    messages: DataFrame, target: str, settings: MessageSettings = LOAD_SETTINGS
) -> StarStore:
    """Load one network's messages into a store, applying both vendor data repairs."""
    store = StarStore(messages.sparkSession, target, QUARANTINE_TABLES)
    rows = _prepare_messages(messages, settings, strict_flag)
    load_or_quarantine(store, rows, ["row_id"], settings, ROW_QUARANTINE)
    return store


def bulk_normalise(
    messages: DataFrame, target: str, settings: MessageSettings = BULK_SETTINGS
) -> StarStore:
    """Normalise the whole table as is, and log the normalised rows as CSV.

    Includes all networks, applies no repairs, and treats any flag other than ``False`` as pending.
    """
    store = StarStore(
        messages.sparkSession, target, {**QUARANTINE_TABLES, LOAD_LOG: LOAD_LOG_TABLE}
    )
    store.create(*store.star_tables)
    rows = _prepare_messages(messages, settings, loose_flag)
    load_or_quarantine(store, rows, ["row_id"], settings, ROW_QUARANTINE)
    return store


def import_sheets(
    spark: SparkSession,
    workbook: str,
    target: str,
    settings: MessageSettings = SHEET_SETTINGS,
) -> StarStore:
    """Load a workbook of CSV sheets, deduplicating messages by keeping the lowest row index."""
    store = StarStore(spark, target, QUARANTINE_TABLES)
    with staged(
        _prepare_messages(read_sheets(spark, workbook), settings, strict_flag)
    ) as rows:
        load_or_quarantine(
            store, rows, ["row_id", "source_file"], settings, SHEET_QUARANTINE
        )
    return store


def _prepare_messages(
    messages: DataFrame, settings: MessageSettings, parse_flag: Callable[[str], Column]
) -> DataFrame:
    """Filter by network and parse ``pending_change``. Null-network rows are kept for quarantine."""
    if settings.network_id is not None:
        messages = messages.where(
            (col("network_id") == settings.network_id) | isnull("network_id")
        )
    return messages.withColumns(
        {
            "pending_text": col("pending_change"),
            "pending_change": parse_flag("pending_change"),
        }
    )
