"""Micro-batch steps that process the sensor messages in incoming webhook posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from sensorloom.functions.ids import valid_guid
from sensorloom.functions.text import decimal_number
from sensorloom.functions.times import day_of, tumbling_window_start
from sensorloom.operators.dedupe import first_per_key, last_per_key
from sensorloom.operators.frames import filter_by_network, filter_not_null
from sensorloom.operators.packed import split_rows
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    GUID,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
    string_struct,
)
from sensorloom.settings import MAIN_NETWORK
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sinks.upsert import upsert
from sensorloom.sources.webhook import (
    ARRIVAL_ORDER,
    parse_posts,
    sensor_messages,
    cast_message_fields,
)
from sensorloom.streaming.memory import GuidDedupSpec

SENSOR_COLUMN = "vendor_sensor_id"

MESSAGES_TABLE_NAME = "messages"
_PASSTHROUGH_SCHEMA = string_struct(
    "sensor_name", "raw_data", "plot_values", "plot_labels"
)
MESSAGE_TABLES = {
    MESSAGES_TABLE_NAME: Table(
        struct(
            struct(data_message_guid=STRING, post_id=LONG, message_date=TIMESTAMP),
            _PASSTHROUGH_SCHEMA,
        )
    )
}

STATES_TABLE_NAME = "sensor_states"
_STATE_SCHEMA = struct(
    vendor_sensor_id=LONG,
    message_date=TIMESTAMP,
    sensor_name=STRING,
    data_message_guid=STRING,
    sensor_state=INT,
    battery_level=INT,
    signal_strength=DOUBLE,
    voltage=DOUBLE,
    pending_change=BOOLEAN,
)
STATE_TABLES = {
    STATES_TABLE_NAME: Table(
        struct(_STATE_SCHEMA, post_id=LONG, message_pos=INT),
        combine=partial(
            last_per_key,
            keys=[SENSOR_COLUMN],
            order=["message_date", *ARRIVAL_ORDER[1:]],
        ),
    )
}

HOURLY_TABLE_NAME = "hourly_measurands"
COUNTED_TABLE_NAME = "counted_messages"
_HOURLY_KEY_SCHEMA = struct(
    vendor_sensor_id=LONG, plot_label=STRING, hour_start=TIMESTAMP
)
_AGGREGATES_SCHEMA = struct(
    value_count=LONG, min_value=DOUBLE, value_sum=DOUBLE, max_value=DOUBLE
)


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy(*_HOURLY_KEY_SCHEMA.names)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.sum("value_sum").alias("value_sum"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("day", day_of("hour_start"))
    )


MEASURAND_TABLES = {
    HOURLY_TABLE_NAME: Table(
        struct(_HOURLY_KEY_SCHEMA, _AGGREGATES_SCHEMA, day=DATE),
        day_column="day",
        combine=_merge_partial_aggregates,
    ),
    COUNTED_TABLE_NAME: Table(string_struct(GUID)),
}
_PACKED_PLOT_COLUMNS = {"plot_values": "plot_value", "plot_labels": "plot_label"}


def identified_messages(posts: DataFrame) -> DataFrame:
    """Return the messages with a valid date and GUID. GUIDs are lowercased; values stay packed."""
    messages = cast_message_fields(
        _parse_raw_messages(posts, [GUID, "message_date", *_PASSTHROUGH_SCHEMA.names])
    )
    return filter_not_null(
        messages.withColumn(GUID, valid_guid(GUID)), GUID, "message_date"
    )


def pass_on_new_messages(
    tables: TableSet, posts: DataFrame, load: Load, new_guids: DataFrame | None = None
) -> None:
    """Append each message's first occurrence to ``MESSAGE_TABLES``.

    Duplicates are dropped no matter how late they arrive.
    """
    with staged(
        first_per_key(identified_messages(posts), [GUID], ARRIVAL_ORDER)
    ) as deduped:
        tables.commit(
            append={
                MESSAGES_TABLE_NAME: _filter_new_messages(
                    tables, MESSAGES_TABLE_NAME, deduped, new_guids
                )
            },
            load=load,
        )


def build_message_dedup_spec() -> GuidDedupSpec:
    """Build the deduplication spec for a stream running :func:`pass_on_new_messages`."""
    return GuidDedupSpec(MESSAGES_TABLE_NAME, identified_messages)


def update_sensor_states(tables: TableSet, posts: DataFrame, load: Load) -> None:
    """Upsert each device's latest message into ``STATE_TABLES``.

    A late-arriving message never overwrites a newer one.
    """
    messages = filter_not_null(
        cast_message_fields(_parse_raw_messages(posts, _STATE_SCHEMA.names)),
        SENSOR_COLUMN,
        "message_date",
    )
    upsert(tables, STATES_TABLE_NAME, messages.drop("received_at"), load)


def sensor_states(tables: TableSet) -> DataFrame:
    """Return the current state of each device."""
    return tables.read(STATES_TABLE_NAME).select(*_STATE_SCHEMA.names)


def update_hourly_measurands(
    tables: TableSet,
    posts: DataFrame,
    load: Load,
    network_id: int | None = MAIN_NETWORK,
    new_guids: DataFrame | None = None,
) -> None:
    """Merge values from uncounted messages into the hourly aggregates in ``MEASURAND_TABLES``."""
    with staged(
        first_per_key(_get_valid_messages(posts, network_id), [GUID], ARRIVAL_ORDER)
    ) as deduped:
        new_messages = _filter_new_messages(
            tables, COUNTED_TABLE_NAME, deduped, new_guids
        )
        upsert(
            tables,
            HOURLY_TABLE_NAME,
            _to_partial_aggregates(new_messages),
            load,
            also_append={COUNTED_TABLE_NAME: new_messages},
        )


def build_measurand_dedup_spec(network_id: int | None = MAIN_NETWORK) -> GuidDedupSpec:
    """Build the deduplication spec for a stream running :func:`update_hourly_measurands`."""
    return GuidDedupSpec(
        COUNTED_TABLE_NAME, partial(_get_valid_messages, network_id=network_id)
    )


def hourly_measurands(tables: TableSet) -> DataFrame:
    """Return the count, min, mean and max of the values per sensor, label and hour."""
    mean = (col("value_sum") / col("value_count")).alias("mean_value")
    return tables.read(HOURLY_TABLE_NAME).select(
        *_HOURLY_KEY_SCHEMA.names, "value_count", "min_value", mean, "max_value"
    )


def _parse_raw_messages(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return sensor_messages(parse_posts(posts, columns))


def _get_valid_messages(posts: DataFrame, network_id: int | None) -> DataFrame:
    required_columns = [GUID, SENSOR_COLUMN, "message_date"]
    messages = filter_by_network(
        _parse_raw_messages(
            posts, [*required_columns, "network_id", *_PACKED_PLOT_COLUMNS]
        ),
        network_id,
    )
    return filter_not_null(cast_message_fields(messages), *required_columns).withColumn(
        GUID, lower(GUID)
    )


def _filter_new_messages(
    tables: TableSet, table_name: str, messages: DataFrame, new_guids: DataFrame | None
) -> DataFrame:
    if new_guids is None:
        return tables.unseen(table_name, messages, [GUID])
    return messages.join(new_guids, GUID, "left_semi")


def _to_partial_aggregates(messages: DataFrame) -> DataFrame:
    measurements = split_rows(messages, _PACKED_PLOT_COLUMNS).withColumn(
        "value", decimal_number("plot_value")
    )
    return filter_not_null(measurements.where(col("plot_label") != ""), "value").select(
        SENSOR_COLUMN,
        "plot_label",
        tumbling_window_start("message_date").alias("hour_start"),
        lit(1).alias("value_count"),
        *(col("value").alias(name) for name in ("min_value", "value_sum", "max_value")),
    )
