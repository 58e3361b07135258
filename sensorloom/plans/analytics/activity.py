"""Approximate message and sensor counts per network, computed from stored daily sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from sensorloom.functions.times import day_of, in_day_range
from sensorloom.schemas import BINARY, DATE, GUID, LONG, struct
from sensorloom.settings import DayRange
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sinks.upsert import upsert

# A theta sketch keeps the 2^14 lowest hashes: it is exact up to that count, and has a standard
# error of 0.8 percent above it. Unlike HyperLogLog, its estimate never depends on row order.
_LOG2_ENTRIES = 14


def _union_sketches(sketch_column: str) -> Column:
    return theta_union_agg(sketch_column, _LOG2_ENTRIES)


def _merge_daily_sketches(partials: DataFrame) -> DataFrame:
    return partials.groupBy("network_id", "reading_day").agg(
        F.sum("reading_count").alias("reading_count"),
        *(
            _union_sketches(name).alias(name)
            for name in ("message_sketch", "sensor_sketch")
        ),
    )


SKETCHES = "daily_sketches"
SKETCH_TABLES = {
    SKETCHES: Table(
        struct(
            network_id=LONG,
            reading_day=DATE,
            reading_count=LONG,
            message_sketch=BINARY,
            sensor_sketch=BINARY,
        ),
        day_column="reading_day",
        combine=_merge_daily_sketches,
    )
}


def daily_sketches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the exact reading count and the message and sensor sketches per network and day.

    Readings are pre-aggregated to one row per sensor and day, so high-volume sensors do not skew
    the join.
    """
    daily_sensor_sketches = readings.groupBy(
        "sensor_id", day_of("message_date").alias("reading_day")
    ).agg(
        count("*").alias("readings"),
        theta_sketch_agg(xxhash64(GUID), _LOG2_ENTRIES).alias("messages"),
    )
    return (
        daily_sensor_sketches.join(
            sensors.select("sensor_id", "network_id"), "sensor_id"
        )
        .groupBy("network_id", "reading_day")
        .agg(
            F.sum("readings").alias("reading_count"),
            _union_sketches("messages").alias("message_sketch"),
            theta_sketch_agg(xxhash64("sensor_id"), _LOG2_ENTRIES).alias(
                "sensor_sketch"
            ),
        )
    )


def store_daily_sketches(
    readings: DataFrame, sensors: DataFrame, target_path: str, load: Load
) -> TableSet:
    """Idempotently upsert a batch of readings, including late arrivals, into the daily sketches."""
    output = TableSet(readings.sparkSession, target_path, SKETCH_TABLES)
    upsert(output, SKETCHES, daily_sketches(readings, sensors), load)
    return output


def estimate_distinct_counts(
    sketches: DataFrame, day_range: DayRange | None = None
) -> DataFrame:
    """Estimate distinct messages and sensors per network, by day and across all days.

    The rows that cover all days have a null ``reading_day``.
    """
    if day_range is not None:
        sketches = sketches.where(in_day_range("reading_day", day_range))
    keys = ["network_id", "reading_day"]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("reading_count").alias("reading_count"),
        theta_sketch_estimate(_union_sketches("message_sketch")).alias(
            "approx_messages"
        ),
        theta_sketch_estimate(_union_sketches("sensor_sketch")).alias("approx_sensors"),
    )
