"""Input table schemas and helpers for defining schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# The column that identifies a message in every source.
GUID = "data_message_guid"


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by the keyword fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_struct(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return struct(**dict.fromkeys(names, STRING))


WEBHOOK_POSTS = struct(post_id=LONG, received_at=TIMESTAMP, payload=STRING)

HISTORY_PAGES = struct(
    page_id=LONG,
    pull_no=INT,
    network_id=LONG,
    request_day=DATE,
    http_status=INT,
    payload=STRING,
)

DEVICE_LISTS = struct(
    list_page_id=LONG, endpoint=STRING, http_status=INT, payload=STRING
)

LEGACY_MESSAGES = struct(
    row_id=LONG,
    data_message_guid=STRING,
    vendor_sensor_id=LONG,
    sensor_name=STRING,
    application_id=LONG,
    network_id=LONG,
    sensor_state=INT,
    message_date=TIMESTAMP,
    raw_data=STRING,
    data_type=STRING,
    data_value=STRING,
    plot_values=STRING,
    plot_labels=STRING,
    battery_level=INT,
    signal_strength=DOUBLE,
    pending_change=STRING,
    voltage=DOUBLE,
)

SENSORS = struct(
    sensor_id=STRING, application_id=LONG, network_id=LONG, sensor_name=STRING
)

DATA_TYPES = string_struct("data_type_id", "data_type")

PLOT_LABELS = string_struct("plot_label_id", "plot_label")

READINGS = struct(
    string_struct(
        "reading_id", "data_message_guid", "sensor_id", "data_type_id", "plot_label_id"
    ),
    message_date=TIMESTAMP,
    raw_data=STRING,
    data_value=STRING,
    plot_value=STRING,
)

STATUS_VALUES = struct(
    signal_strength=DOUBLE, battery_level=INT, pending_change=BOOLEAN, voltage=DOUBLE
)

READING_STATUS = struct(string_struct("reading_id", "data_message_guid"), STATUS_VALUES)

WEATHER_POLLS = struct(
    rec_id=LONG,
    device_guid=STRING,
    metric=STRING,
    request_day=DATE,
    poll_time_stamp=STRING,
    var_value=DOUBLE,
)

LOGON_EVENTS = struct(
    logon_id=LONG, logon_at=TIMESTAMP, client_host=STRING, login_name=STRING
)

IP_ALLOWLIST = string_struct("ip_address", "ip_id", "ip_name", "ip_description")

ANNEX_READINGS = struct(
    annex_row_id=LONG,
    sensor_id=STRING,
    plot_label_id=STRING,
    message_date=TIMESTAMP,
    plot_value=STRING,
    signal_strength=DOUBLE,
    battery_level=INT,
    voltage=DOUBLE,
)

SPOT_CHECKS = struct(
    check_id=LONG, sensor_id=STRING, checked_at=TIMESTAMP, reference_celsius=DOUBLE
)

INPUT_TABLES = {
    "webhook_posts": WEBHOOK_POSTS,
    "history_pages": HISTORY_PAGES,
    "device_lists": DEVICE_LISTS,
    "legacy_messages": LEGACY_MESSAGES,
    "sensors": SENSORS,
    "data_types": DATA_TYPES,
    "plot_labels": PLOT_LABELS,
    "readings": READINGS,
    "reading_status": READING_STATUS,
    "weather_polls": WEATHER_POLLS,
    "logon_events": LOGON_EVENTS,
    "ip_allowlist": IP_ALLOWLIST,
    "annex_readings": ANNEX_READINGS,
    "spot_checks": SPOT_CHECKS,
}
