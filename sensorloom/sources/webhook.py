"""Parse webhook posts, each holding a gateway message and its sensor messages as string fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, size
from pyspark.sql.types import ArrayType

from sensorloom.functions.text import (
    decimal_number,
    numeric_id,
    strict_flag,
    whole_number,
)
from sensorloom.functions.times import message_time
from sensorloom.operators.frames import filter_not_null
from sensorloom.schemas import struct, string_struct
from sensorloom.sources.json_payloads import parse_payloads

# Column name -> vendor field name.
GATEWAY_FIELDS = {
    "gateway_id": "gatewayID",
    "gateway_name": "gatewayName",
    "account_id": "accountID",
    "network_id": "networkID",
    "message_type": "messageType",
    "power": "power",
    "battery_level": "batteryLevel",
    "gateway_date": "date",
    "announced_count": "count",
    "signal_strength": "signalStrength",
    "pending_change": "pendingChange",
}
MESSAGE_FIELDS = {
    "vendor_sensor_id": "sensorID",
    "sensor_name": "sensorName",
    "application_id": "applicationID",
    "network_id": "networkID",
    "data_message_guid": "dataMessageGUID",
    "sensor_state": "state",
    "message_date": "messageDate",
    "raw_data": "rawData",
    "data_type": "dataType",
    "data_value": "dataValue",
    "plot_values": "plotValues",
    "plot_labels": "plotLabels",
    "battery_level": "batteryLevel",
    "signal_strength": "signalStrength",
    "pending_change": "pendingChange",
    "voltage": "voltage",
}

# The order in which messages reached the webhook.
ARRIVAL_ORDER = ("received_at", "post_id", "message_pos")

_MESSAGE_FIELD_PARSERS = {
    "vendor_sensor_id": numeric_id,
    "application_id": numeric_id,
    "network_id": numeric_id,
    "sensor_state": whole_number,
    "message_date": message_time,
    "battery_level": whole_number,
    "signal_strength": decimal_number,
    "pending_change": strict_flag,
    "voltage": decimal_number,
}


def parse_posts(
    posts: DataFrame, message_columns: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse each post's payload, adding ``is_json``, ``gatewayMessage`` and ``sensorMessages``.

    Only the sensor message fields in ``message_columns`` are parsed; the rest are skipped.
    """
    message_schema = string_struct(*(MESSAGE_FIELDS[name] for name in message_columns))
    gateway_schema = string_struct(*GATEWAY_FIELDS.values())
    return parse_payloads(
        posts,
        struct(gatewayMessage=gateway_schema, sensorMessages=ArrayType(message_schema)),
    )


def filter_usable_posts(parsed: DataFrame) -> DataFrame:
    """Keep the parsed posts that have both a gateway object and an array of messages."""
    return filter_not_null(parsed, "gatewayMessage", "sensorMessages")


def gateway_messages(parsed: DataFrame) -> DataFrame:
    """Return the raw gateway fields and the actual ``message_count`` of each usable post."""
    return filter_usable_posts(parsed).select(
        "post_id",
        "received_at",
        *_alias_fields(col("gatewayMessage"), GATEWAY_FIELDS),
        size("sensorMessages").alias("message_count"),
    )


def sensor_messages(parsed: DataFrame, *post_columns: Column) -> DataFrame:
    """Explode usable posts into one row per raw message, with the ``ARRIVAL_ORDER`` columns."""
    parsed_fields = parsed.schema["sensorMessages"].dataType.elementType.names
    fields = {
        name: field for name, field in MESSAGE_FIELDS.items() if field in parsed_fields
    }
    exploded = filter_usable_posts(parsed).select(
        "post_id",
        "received_at",
        *post_columns,
        posexplode("sensorMessages").alias("message_pos", "_message"),
    )
    return exploded.select("*", *_alias_fields(col("_message"), fields)).drop(
        "_message"
    )


def cast_message_fields(messages: DataFrame) -> DataFrame:
    """Cast the ID, date, numeric and boolean columns from :func:`sensor_messages`.

    Values that cannot be parsed become null.
    """
    return messages.withColumns(
        {
            name: parser(name)
            for name, parser in _MESSAGE_FIELD_PARSERS.items()
            if name in messages.columns
        }
    )


def _alias_fields(record: Column, fields: Mapping[str, str]) -> list[Column]:
    return [record[field].alias(name) for name, field in fields.items()]
