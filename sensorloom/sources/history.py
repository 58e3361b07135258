"""Parse vendor API responses: message history, sensor list and gateway list.

Each page is a JSON envelope whose ``Result`` field is an array of records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType, DataType

from sensorloom.functions.text import first_true_condition
from sensorloom.functions.times import parse_service_timestamp
from sensorloom.operators.dedupe import last_per_key
from sensorloom.operators.frames import filter_not_null
from sensorloom.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from sensorloom.sources.json_payloads import parse_payloads

FieldMapping = Mapping[str, tuple[str, DataType]]

# Column name -> (vendor field name, data type).
RECORD_FIELDS: FieldMapping = {
    "data_message_guid": ("DataMessageGUID", STRING),
    "vendor_sensor_id": ("SensorID", LONG),
    "message_date": ("MessageDate", STRING),
    "sensor_state": ("State", INT),
    "signal_strength": ("SignalStrength", DOUBLE),
    "voltage": ("Voltage", DOUBLE),
    "battery": ("Battery", INT),
    "raw_data": ("Data", STRING),
    "display_data": ("DisplayData", STRING),
    "plot_value": ("PlotValue", STRING),
    "met_notification_requirements": ("MetNotificationRequirements", BOOLEAN),
    "gateway_id": ("GatewayID", LONG),
    "data_value": ("DataValues", STRING),
    "data_type": ("DataTypes", STRING),
    "plot_values": ("PlotValues", STRING),
    "plot_labels": ("PlotLabels", STRING),
}
SENSOR_LIST_FIELDS: FieldMapping = {
    "vendor_sensor_id": ("SensorID", LONG),
    "application_id": ("ApplicationID", LONG),
    "sensor_name": ("SensorName", STRING),
    "account_id": ("AccountID", LONG),
}
GATEWAY_LIST_FIELDS: FieldMapping = {
    "gateway_id": ("GatewayID", LONG),
    "network_id": ("NetworkID", LONG),
    "gateway_name": ("Name", STRING),
}

# Schema of a parsed record. Only message_date differs from its source type.
RECORD_SCHEMA = struct(
    **{name: dtype for name, (_, dtype) in RECORD_FIELDS.items()}
    | {"message_date": TIMESTAMP}
)

# The order in which history records were fetched.
FETCH_ORDER = ("pull_no", "page_id", "record_pos")


def parse_pages(pages: DataFrame, columns: Iterable[str] = RECORD_FIELDS) -> DataFrame:
    """Parse each history page's ``Result`` array, setting ``problem`` for invalid pages."""
    return _parse_responses(pages, {name: RECORD_FIELDS[name] for name in columns})


def explode_page_records(parsed: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, including the ``FETCH_ORDER`` columns."""
    records = _explode_records(parsed, ["page_id", "pull_no"], RECORD_FIELDS)
    if "message_date" in records.columns:
        return records.withColumn(
            "message_date", parse_service_timestamp("message_date")
        )
    return records


def parse_history_records(
    pages: DataFrame, columns: Iterable[str] = RECORD_FIELDS
) -> DataFrame:
    """Return the records from all valid pages, parsing only the requested columns."""
    return explode_page_records(parse_pages(pages, columns))


def sensor_list(device_lists: DataFrame) -> DataFrame:
    """Return the latest entry for each listed sensor."""
    return _get_latest_entries(
        device_lists, "SensorList", SENSOR_LIST_FIELDS, "vendor_sensor_id"
    )


def gateway_list(device_lists: DataFrame) -> DataFrame:
    """Return the latest entry for each listed gateway."""
    return _get_latest_entries(
        device_lists, "GatewayList", GATEWAY_LIST_FIELDS, "gateway_id"
    )


def _get_latest_entries(
    device_lists: DataFrame, endpoint: str, fields: FieldMapping, key: str
) -> DataFrame:
    parsed = _parse_responses(device_lists.where(col("endpoint") == endpoint), fields)
    entries = filter_not_null(_explode_records(parsed, ["list_page_id"], fields), key)
    return last_per_key(entries, [key], ["list_page_id", "record_pos"]).select(*fields)


def _parse_responses(pages: DataFrame, fields: FieldMapping) -> DataFrame:
    record_schema = struct(**dict(fields.values()))
    error_reason = first_true_condition(
        {
            "request_failed": col("http_status") != 200,
            "not_json": ~col("is_json"),
            "no_result_array": col("Result").isNull(),
        }
    )
    return parse_payloads(pages, struct(Result=ArrayType(record_schema))).withColumn(
        "problem", error_reason
    )


def _explode_records(
    parsed: DataFrame, page_columns: list[str], fields: FieldMapping
) -> DataFrame:
    parsed_fields = parsed.schema["Result"].dataType.elementType.names
    exploded = parsed.where(col("problem").isNull()).select(
        *page_columns, posexplode("Result").alias("record_pos", "_record")
    )
    return exploded.select(
        *page_columns,
        "record_pos",
        *(
            col("_record")[field].alias(name)
            for name, (field, _) in fields.items()
            if field in parsed_fields
        ),
    )
