"""Reconcile messages across sources and combine them into one deduplicated log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit, lower, when

from sensorloom.functions.ids import valid_guid
from sensorloom.functions.text import first_true_condition
from sensorloom.functions.times import day_of, in_day_range
from sensorloom.operators.dedupe import all_equal, first_per_key
from sensorloom.operators.frames import filter_not_null, union_all
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import (
    DATE,
    GUID,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
    string_struct,
)
from sensorloom.settings import ALL_DAYS, PACKED_COLUMNS, DayRange
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.history import parse_history_records
from sensorloom.sources.webhook import parse_posts, sensor_messages, cast_message_fields

_COMMON_COLUMNS = (GUID, "vendor_sensor_id", "message_date", *PACKED_COLUMNS)

_LOG_SCHEMA = struct(
    struct(
        data_message_guid=STRING,
        origin=STRING,
        vendor_sensor_id=LONG,
        message_date=TIMESTAMP,
    ),
    string_struct(*PACKED_COLUMNS),
)

# A row's position in its source; each source populates only its own columns.
_SOURCE_POSITION_SCHEMA = struct(
    row_id=LONG,
    post_id=LONG,
    message_pos=INT,
    pull_no=INT,
    page_id=LONG,
    record_pos=INT,
)

LOG_TABLES = {
    "messages": Table(
        struct(_LOG_SCHEMA, copies=LONG, message_day=DATE), day_column="message_day"
    ),
    "quarantined_rows": Table(
        struct(_LOG_SCHEMA, _SOURCE_POSITION_SCHEMA, reason=STRING)
    ),
}


def reconcile(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Count webhook and history records per GUID, and check whether their raw data matches."""
    columns = [GUID, "raw_data"]
    webhook_messages = sensor_messages(parse_posts(posts, columns)).select(
        *columns, "post_id"
    )
    history_messages = parse_history_records(pages, columns).select(*columns, "page_id")
    webhook_count = count("post_id")
    history_count = count("page_id")
    outcome = (
        when(history_count == 0, "webhook_only")
        .when(webhook_count == 0, "history_only")
        .when(all_equal("raw_data"), "same")
        .otherwise("different")
    )
    return (
        filter_not_null(union_all([webhook_messages, history_messages]), GUID)
        .groupBy(lower(GUID).alias(GUID))
        .agg(
            webhook_count.alias("webhook_copies"),
            history_count.alias("history_copies"),
            outcome.alias("outcome"),
        )
    )


def write_message_log(
    legacy: DataFrame,
    posts: DataFrame,
    pages: DataFrame,
    target: str,
    days: DayRange = ALL_DAYS,
) -> TableSet:
    """Write deduplicated messages partitioned by day, overwriting any existing log.

    Duplicates are resolved by source priority: legacy table, then webhook, then history.
    """
    sources = {
        "legacy": legacy.select(*_COMMON_COLUMNS, "row_id"),
        "webhook": cast_message_fields(
            sensor_messages(parse_posts(posts, _COMMON_COLUMNS))
        ),
        "history": parse_history_records(
            pages.where(in_day_range("request_day", days)), _COMMON_COLUMNS
        ),
    }
    combined = union_all(
        df.withColumns({"origin": lit(origin), "preference": lit(priority)})
        for priority, (origin, df) in enumerate(sources.items())
    )
    quarantine_rules = {
        "bad_guid": valid_guid(GUID).isNull(),
        "bad_date": isnull("message_date"),
    }
    output = TableSet(legacy.sparkSession, target, LOG_TABLES)
    with staged(
        combined.withColumn("reason", first_true_condition(quarantine_rules))
    ) as rows:
        valid_rows = rows.where(isnull("reason")).withColumn(GUID, lower(GUID))
        deduplicated = first_per_key(
            valid_rows,
            [GUID],
            ["preference", *_SOURCE_POSITION_SCHEMA.names],
            count_as="copies",
        )
        output.commit(
            replace={
                "messages": deduplicated.withColumn(
                    "message_day", day_of("message_date")
                ),
                "quarantined_rows": rows.where(isnotnull("reason")),
            }
        )
    return output
