"""Factories for test input rows. All names, addresses and IDs are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from sensorloom.schemas import INPUT_TABLES
from sensorloom.settings import MAIN_NETWORK, SITE_STATION
from sensorloom.sources.tables import table_path

START = datetime(2021, 9, 1)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def guid(number: int) -> str:
    """Return a valid GUID that contains letters, so tests can exercise case sensitivity."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def to_arrow(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(to_arrow(table_name, rows), INPUT_TABLES[table_name])


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples and space-separated column names, keeping timestamps naive."""
    data = pa.table(dict(zip(columns.split(), zip(*rows))))
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def write_tables(data_dir: str, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_message(number: int, **changes: object) -> dict:
    """Build a valid webhook message with two measurands."""
    return {
        "sensorID": "7",
        "sensorName": "Hall",
        "applicationID": "201",
        "networkID": str(MAIN_NETWORK),
        "dataMessageGUID": guid(number),
        "state": "0",
        "messageDate": str(at(minutes=number)),
        "rawData": "45.5%2c20.25",
        "dataType": "Percentage|TemperatureData",
        "dataValue": "45.5|20.25",
        "plotValues": "45.5|20.25",
        "plotLabels": "Humidity|Celsius",
        "batteryLevel": "90",
        "signalStrength": "80",
        "pendingChange": "False",
        "voltage": "3.1",
        **changes,
    }


def make_post(
    post_id: int,
    messages: list,
    received_at: datetime | None = None,
    **gateway_fields: object,
) -> dict:
    """Build a webhook post containing the given messages."""
    body = {
        "gatewayMessage": {
            "gatewayID": "50",
            "count": str(len(messages)),
            **gateway_fields,
        },
        "sensorMessages": messages,
    }
    return {
        "post_id": post_id,
        "received_at": received_at or at(post_id),
        "payload": json.dumps(body),
    }


def make_record(number: int, **changes: object) -> dict:
    """Build a valid history record for the same message as ``make_message(number)``."""
    epoch_ms = (at(minutes=number) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    return {
        "DataMessageGUID": guid(number),
        "SensorID": 7,
        "MessageDate": f"/Date({epoch_ms})/",
        "State": 0,
        "SignalStrength": 80,
        "Voltage": 3.1,
        "Battery": 90,
        "Data": "45.5%2c20.25",
        "DisplayData": "45.5, 20.25",
        "PlotValue": "45.5",
        "MetNotificationRequirements": False,
        "GatewayID": 50,
        "DataValues": "45.5|20.25",
        "DataTypes": "Percentage|TemperatureData",
        "PlotValues": "45.5|20.25",
        "PlotLabels": "Humidity|Celsius",
        **changes,
    }


def make_page(page_id: int, records: object, **changes: object) -> dict:
    """Build a history page with ``records`` as its result."""
    return {
        "page_id": page_id,
        "pull_no": 1,
        "network_id": MAIN_NETWORK,
        "request_day": START.date(),
        "http_status": 200,
        "payload": json.dumps({"Method": "DataMessages", "Result": records}),
        **changes,
    }


def make_list_page(
    list_page_id: int, endpoint: str, entries: list, **changes: object
) -> dict:
    """Build a page of the sensor or gateway list."""
    payload = json.dumps({"Method": endpoint, "Result": entries})
    row = {
        "list_page_id": list_page_id,
        "endpoint": endpoint,
        "http_status": 200,
        "payload": payload,
    }
    return row | changes


def device_lists() -> list[dict]:
    """Build device lists containing the default sensor and gateway of ``make_record``."""
    return [
        make_list_page(
            1,
            "SensorList",
            [{"SensorID": 7, "ApplicationID": 201, "SensorName": "Hall"}],
        ),
        make_list_page(
            2,
            "GatewayList",
            [{"GatewayID": 50, "NetworkID": MAIN_NETWORK, "Name": "Hub"}],
        ),
    ]


def legacy_row(row_id: int, **changes: object) -> dict:
    """Build a valid row of the legacy flat table with two measurands."""
    return {
        "row_id": row_id,
        "data_message_guid": guid(row_id),
        "vendor_sensor_id": 7,
        "sensor_name": "Hall",
        "application_id": 201,
        "network_id": MAIN_NETWORK,
        "sensor_state": 0,
        "message_date": at(minutes=row_id),
        "raw_data": "45.5%2c20.25",
        "data_type": "Percentage|TemperatureData",
        "data_value": "45.5|20.25",
        "plot_values": "45.5|20.25",
        "plot_labels": "Humidity|Celsius",
        "battery_level": 90,
        "signal_strength": 80.0,
        "pending_change": "False",
        "voltage": 3.1,
        **changes,
    }


def make_sensor(sensor_id: str, name: str | None, **changes: object) -> dict:
    """Build a ``sensors`` row."""
    row = {
        "sensor_id": sensor_id,
        "application_id": 201,
        "network_id": MAIN_NETWORK,
        "sensor_name": name,
    }
    return row | changes


def labels(*names: str) -> list[dict]:
    """Build ``plot_labels`` rows with IDs of the form ``label-<name>``."""
    return [{"plot_label_id": f"label-{name}", "plot_label": name} for name in names]


def make_reading(
    sensor_id: str, label: str, ts: datetime, value: object, **changes: object
) -> dict:
    """Build a ``readings`` row. Rows with the same sensor and timestamp share a message GUID."""
    value_str = f"{value:.2f}" if isinstance(value, float) else str(value)
    return {
        "reading_id": f"{sensor_id} {ts} {label}",
        "data_message_guid": f"{sensor_id} {ts}",
        "sensor_id": sensor_id,
        "data_type_id": "type-1",
        "plot_label_id": f"label-{label}",
        "message_date": ts,
        "raw_data": value_str,
        "data_value": value_str,
        "plot_value": value_str,
        **changes,
    }


def status(of_reading: Mapping, **changes: object) -> dict:
    """Build a ``reading_status`` row for the given reading."""
    return {
        "reading_id": of_reading["reading_id"],
        "data_message_guid": of_reading["data_message_guid"],
        "signal_strength": 80.0,
        "battery_level": 90,
        "pending_change": False,
        "voltage": 3.1,
        **changes,
    }


def make_poll(
    metric: str, ts: datetime, value: float | None, **changes: object
) -> dict:
    """Build a ``weather_polls`` row for the site's weather station."""
    return {
        "rec_id": 1,
        "device_guid": SITE_STATION,
        "metric": metric,
        "request_day": ts.date(),
        "poll_time_stamp": ts.isoformat(),
        "var_value": value,
        **changes,
    }
