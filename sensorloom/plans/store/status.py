"""Status values, which sensors send once per message and the store repeats for each reading."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sensorloom.functions.text import finite_or_null
from sensorloom.operators.dedupe import all_equal
from sensorloom.schemas import STATUS_VALUES
from sensorloom.sinks.star import READING_KEY
from sensorloom.sinks.table_set import TableSet, write_table


def join_status_to_readings(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Join status rows to their reading's sensor and date, setting non-finite values to null."""
    reading_metadata = readings.select(*READING_KEY, "sensor_id", "message_date")
    cleaned = status.withColumns(
        {name: finite_or_null(name) for name in ("signal_strength", "voltage")}
    )
    return cleaned.join(reading_metadata, list(READING_KEY))


def message_status(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per message with its maximum status values and whether all its rows match."""
    return (
        join_status_to_readings(readings, status)
        .groupBy("data_message_guid")
        .agg(
            count("*").alias("status_rows"),
            *(F.max(name).alias(name) for name in STATUS_VALUES.names),
            reduce(and_, map(all_equal, STATUS_VALUES.names)).alias("uniform"),
        )
    )


def compact_status(readings: DataFrame, status: DataFrame, target: str) -> TableSet:
    """Aggregate status rows per message and write them to the ``message_status`` table."""
    return write_table(message_status(readings, status), target, "message_status")


def with_status_row_count(readings: DataFrame, status: DataFrame) -> DataFrame:
    """Add ``status_rows``, the number of status rows for each reading."""
    counts = status.groupBy(*READING_KEY).agg(count("*").alias("status_rows"))
    return readings.join(counts, list(READING_KEY), "left").fillna({"status_rows": 0})
