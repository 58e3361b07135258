"""Device name history. The store keys sensors by name only, so renames make identity ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sensorloom.functions.text import normalize_name
from sensorloom.operators.components import linked_groups
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.ordered import (
    LOCAL_RUN_ID,
    assign_balanced_blocks,
    with_row_numbers,
    collapse_runs,
)
from sensorloom.runtime.scratch import checkpoint

DEVICE = "vendor_sensor_id"


def name_periods(messages: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) name history per device, ignoring case and spaces."""
    order_by = ["message_date", "row_id"]
    device_names = filter_not_null(
        messages, DEVICE, "sensor_name", "message_date"
    ).select(DEVICE, *order_by, normalize_name("sensor_name").alias("sensor_key"))
    periods = collapse_runs(
        assign_balanced_blocks(device_names, [DEVICE], order_by),
        [DEVICE],
        order_by,
        same=["sensor_key"],
    )
    return with_row_numbers(
        checkpoint(periods), [DEVICE], [LOCAL_RUN_ID], "version_no"
    ).select(
        DEVICE,
        "version_no",
        "sensor_key",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("point_count").alias("messages"),
    )


def identity_groups(messages: DataFrame) -> DataFrame:
    """Group devices into connected components, linking those that have ever used the same name."""
    device_names = filter_not_null(messages, DEVICE).select(
        DEVICE, normalize_name("sensor_name").alias("sensor_key")
    )
    return linked_groups(
        device_names.where(col("sensor_key") != ""), DEVICE, "sensor_key"
    ).select(
        DEVICE,
        "group_id",
        col("group_members").alias("device_count"),
        col("group_links").alias("name_count"),
    )
