"""Merge overlapping history pulls into one deduplicated set of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, when

from sensorloom.functions.times import in_day_range
from sensorloom.operators.dedupe import first_per_key
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.overlay import overlay_corrections
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import GUID, INT, LONG, STRING, struct
from sensorloom.settings import ALL_DAYS, DayRange
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.history import (
    FETCH_ORDER,
    RECORD_SCHEMA,
    gateway_list,
    parse_history_records,
    sensor_list,
)

OLDER_PULL, NEWER_PULL = 1, 2

MERGED_MESSAGE_SCHEMA = struct(
    RECORD_SCHEMA,
    pull_no=INT,
    application_id=LONG,
    sensor_name=STRING,
    account_id=LONG,
    network_id=LONG,
    gateway_name=STRING,
)

MERGE_TABLES = {
    "messages": Table(MERGED_MESSAGE_SCHEMA, "csv", export=True),
    "records_without_guid": Table(
        struct(MERGED_MESSAGE_SCHEMA, page_id=LONG, record_pos=INT)
    ),
}

_CORRECTABLE_COLUMNS = ("sensor_state", "battery", "voltage", "raw_data", "gateway_id")


def build_merged_messages(
    pages: DataFrame, device_lists: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Keep the first fetched record per GUID and enrich it with sensor and gateway metadata.

    ``network_id`` comes from the gateway. Metadata is null for devices missing from the device
    lists. Records without a GUID cannot be deduplicated, so all of them are kept.
    """
    records = parse_history_records(
        pages.where(in_day_range("request_day", days))
    ).withColumns(
        {GUID: lower(GUID), "_place": when(isnull(GUID), F.struct(*FETCH_ORDER))}
    )
    messages = first_per_key(records, [GUID, "_place"], FETCH_ORDER).drop("_place")
    enriched = lookup_join(messages, sensor_list(device_lists), ["vendor_sensor_id"])
    return lookup_join(enriched, gateway_list(device_lists), ["gateway_id"])


def merge_history(
    pages: DataFrame, device_lists: DataFrame, target: str, days: DayRange = ALL_DAYS
) -> TableSet:
    """Write merged messages as time-sorted CSV, with null-GUID records in a separate table."""
    output = TableSet(pages.sparkSession, target, MERGE_TABLES)
    with staged(build_merged_messages(pages, device_lists, days)) as merged:
        sorted_messages = filter_not_null(merged, GUID).orderBy(
            col("message_date").asc_nulls_last(), GUID
        )
        output.commit(
            replace={
                "messages": sorted_messages,
                "records_without_guid": merged.where(isnull(GUID)),
            }
        )
    return output


def overlay_pulls(pages: DataFrame) -> DataFrame:
    """Merge the newer pull into the older one column by column, and flag changed messages."""
    pull_pages = pages.where(col("pull_no").isin(OLDER_PULL, NEWER_PULL))
    records = filter_not_null(
        parse_history_records(pull_pages, [GUID, *_CORRECTABLE_COLUMNS]), GUID
    )
    normalised = records.withColumn(GUID, lower(GUID))
    merged = overlay_corrections(
        normalised,
        [GUID],
        _CORRECTABLE_COLUMNS,
        FETCH_ORDER,
        col("pull_no") == NEWER_PULL,
    )
    origin = when(~col("has_correction"), "older").when(~col("has_base"), "newer")
    return merged.select(
        GUID, *_CORRECTABLE_COLUMNS, origin.otherwise("both").alias("origin"), "changed"
    )
