"""Pre-migration data quality checks for the legacy flat table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    size,
    struct,
)

from sensorloom.functions.ids import valid_guid
from sensorloom.functions.text import true_condition_names, strict_flag
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.packed import split_packed, repair_messages
from sensorloom.settings import (
    LOAD_SETTINGS,
    PACKED_COLUMNS,
    PARTICLE_LABELS,
    MAX_COLUMN_LENGTHS,
    TRAILING_VALUE_PREFIXES,
    MessageSettings,
    RepairOrder,
)

_ELEMENT_COUNT_COLUMNS = {
    "raw_data": "raw_pieces",
    "data_value": "value_pieces",
    "data_type": "type_pieces",
    "plot_values": "plot_pieces",
    "plot_labels": "label_pieces",
}


def row_problems(messages: DataFrame) -> DataFrame:
    """Return one ``(row_id, problem)`` row per failed validation check; valid rows are omitted."""
    with_guid = messages.withColumn("guid", valid_guid("data_message_guid"))
    duplicate_guids = (
        filter_not_null(with_guid, "guid")
        .groupBy("guid")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    has_null_id = (
        isnull("vendor_sensor_id") | isnull("application_id") | isnull("network_id")
    )
    error_conditions = {
        "bad_guid": isnull("guid"),
        "repeated_guid": col("row_id") > col("first_row_id"),
        "null_id": has_null_id,
        "null_name": isnull("sensor_name"),
        "null_date": isnull("message_date"),
        "null_raw_data": isnull("raw_data"),
        "bad_flag": strict_flag("pending_change").isNull(),
    }
    joined = lookup_join(with_guid, duplicate_guids, ["guid"])
    return joined.select(
        "row_id", explode(true_condition_names(error_conditions)).alias("problem")
    )


def order_conflicts(
    messages: DataFrame, name_prefixes: Sequence[str] = TRAILING_VALUE_PREFIXES
) -> DataFrame:
    """Return messages whose repaired raw data depends on the order of the two repairs."""
    repair_orders = {
        "strip_first": RepairOrder.STRIP_FIRST,
        "repair_first": RepairOrder.AIR_QUALITY_FIRST,
    }
    rows = messages.where(col("plot_labels").isin(*PARTICLE_LABELS))
    rows = rows.withColumn("original", col("raw_data"))
    for output_column, order in repair_orders.items():
        rows = repair_messages(
            rows,
            MessageSettings(repair_order=order, name_prefixes=tuple(name_prefixes)),
        )
        rows = rows.withColumns(
            {output_column: col("raw_data"), "raw_data": col("original")}
        )
    conflicts = rows.where(col("strip_first") != col("repair_first"))
    return conflicts.select("row_id", "sensor_name", *repair_orders)


def length_audit(
    messages: DataFrame, settings: MessageSettings = LOAD_SETTINGS
) -> DataFrame:
    """Summarise repaired messages by sensor type and the element counts of their packed columns."""
    count_columns = list(_ELEMENT_COUNT_COLUMNS.values())
    size_exprs = (
        size(split_packed(packed_column, settings.delimiters)).alias(count_column)
        for packed_column, count_column in _ELEMENT_COUNT_COLUMNS.items()
    )
    return (
        repair_messages(messages, settings)
        .groupBy("application_id", *size_exprs)
        .agg(
            count("*").alias("messages"),
            countDistinct("vendor_sensor_id").alias("sensor_count"),
        )
        .withColumn("aligned", least(*count_columns) == greatest(*count_columns))
    )


def truncation_losses(messages: DataFrame) -> DataFrame:
    """Measure truncation under the store's length limits, per sensor type and packed column."""
    field_structs = (
        struct(
            lit(packed_column).alias("field_name"),
            lit(MAX_COLUMN_LENGTHS[element_column]).alias("width"),
            col(packed_column).alias("text"),
        )
        for packed_column, element_column in PACKED_COLUMNS.items()
    )
    length = F.length("piece")
    excess_length = greatest(length - col("width"), lit(0))
    return (
        messages.select("application_id", inline(array(*field_structs)))
        .select(
            "application_id",
            "field_name",
            "width",
            explode(split_packed("text")).alias("piece"),
        )
        .groupBy("application_id", "field_name")
        .agg(
            count("*").alias("pieces"),
            count_if(excess_length > 0).alias("cut_pieces"),
            F.sum(excess_length).alias("lost_characters"),
            F.max(length).alias("longest"),
        )
    )
