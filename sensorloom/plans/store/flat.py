"""Denormalised view of the store's readings, with sensor, type and label names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sensorloom.sinks.table_set import TableSet, write_table

FLAT_VIEW = "readings_flat"

FLAT_COLUMNS = (
    "sensor_name",
    "message_date",
    "raw_data",
    "data_value",
    "data_type",
    "plot_value",
    "plot_label",
)


def denormalise_readings(
    readings: DataFrame,
    sensors: DataFrame,
    data_types: DataFrame,
    plot_labels: DataFrame,
) -> DataFrame:
    """Replace sensor, type and label ids with names, dropping readings with any unmatched id."""
    return (
        readings.join(data_types, "data_type_id")
        .join(plot_labels, "plot_label_id")
        .join(sensors, "sensor_id")
        .select("reading_id", *FLAT_COLUMNS)
    )


def get_latest_readings(flat_readings: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` denormalised readings; each task emits only its local top N."""
    return flat_readings.orderBy(desc("message_date"), "reading_id").limit(limit)


def export_readings(
    flat_readings: DataFrame, target: str, view_name: str = FLAT_VIEW
) -> TableSet:
    """Register denormalised readings as a temporary view and write them to CSV, newest first.

    The sort key includes the reading id to avoid skew when many readings share a timestamp.
    """
    flat_readings.drop("reading_id").createOrReplaceTempView(view_name)
    sorted_readings = flat_readings.orderBy(desc("message_date"), "reading_id").drop(
        "reading_id"
    )
    return write_table(sorted_readings, target, "readings", "csv")
