"""Typed tables per physical quantity, with one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from sensorloom.operators.pivot import pivot_by_label
from sensorloom.plans.analytics.values import parse_numeric_values
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import DOUBLE, STRING, TIMESTAMP, struct
from sensorloom.sinks.table_set import Table, TableSet

# Maps each quantity's plot labels, exactly as stored, to their output columns.
QUANTITIES = {
    "humidity": {
        "Humidity": "humidity",
        "Celsius": "celsius",
        "DewPoint": "dew_point",
        "GramsPerKilogram": "grams_per_kilogram",
    },
    "temperature": {"Celsius": "celsius"},
    "light": {"Lux": "lux", "Light": "light"},
    "motion": {"Motion": "motion"},
    "air_quality": {"PM1": "pm1", "PM2.5": "pm2_5", "PM10": "pm10"},
    "co2": {"CO2": "co2", "CO2TimeWeightedAvera": "co2_average"},
    "air_velocity": {"AirVelocity": "air_velocity", "Celsius": "celsius"},
}
ALL_QUANTITIES = "all_quantities"

_MESSAGE_SCHEMA = struct(
    data_message_guid=STRING, sensor_id=STRING, message_date=TIMESTAMP
)
_LABEL_COLUMNS = {
    label: name for labels in QUANTITIES.values() for label, name in labels.items()
}

QUANTITY_TABLES = {
    table: Table(struct(_MESSAGE_SCHEMA, **dict.fromkeys(labels.values(), DOUBLE)))
    for table, labels in {**QUANTITIES, ALL_QUANTITIES: _LABEL_COLUMNS}.items()
}


def pivot_message_quantities(readings: DataFrame, plot_labels: DataFrame) -> DataFrame:
    """Pivot readings to one row per message, taking the maximum value for each quantity label."""
    values = parse_numeric_values(readings, plot_labels, list(_LABEL_COLUMNS))
    return pivot_by_label(
        values, _MESSAGE_SCHEMA.names, "plot_label", "value", _LABEL_COLUMNS
    )


def write_quantity_tables(
    readings: DataFrame, plot_labels: DataFrame, target_path: str
) -> TableSet:
    """Write one table per entry in ``QUANTITIES``, plus a wide table with all their columns.

    The humidity and air velocity tables include temperature, but exclude messages in which all
    their other measurements are null.
    """
    output = TableSet(readings.sparkSession, target_path, QUANTITY_TABLES)
    with staged(pivot_message_quantities(readings, plot_labels)) as messages:
        tables = {ALL_QUANTITIES: messages}
        for table, labels in QUANTITIES.items():
            filter_columns = [
                name
                for name in labels.values()
                if name != "celsius" or table == "temperature"
            ]
            tables[table] = messages.where(coalesce(*filter_columns).isNotNull())
        output.commit(replace=tables)
    return output
