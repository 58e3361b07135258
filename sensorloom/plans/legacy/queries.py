"""Run the legacy jobs on a directory of input tables. Jobs that write use a new scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.operators import packed
from sensorloom.plans.legacy import audits, export, identity, migrate
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.settings import PACKED_COLUMNS, TRAILING_VALUE_PREFIXES
from sensorloom.sinks.star import StarStore
from sensorloom.sources.tables import read_table


def strip_trailing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw data without the spurious value that some sensors append."""
    matches_prefix = packed.has_listed_prefix("sensor_name", TRAILING_VALUE_PREFIXES)
    stripped = packed.strip_trailing_value(
        _read_legacy_messages(spark, data_dir), TRAILING_VALUE_PREFIXES
    )
    return stripped.select("row_id", matches_prefix.alias("matched"), "raw_data")


def air_quality_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with particle values padded and reordered to match their labels."""
    repaired = packed.repair_air_quality(_read_legacy_messages(spark, data_dir))
    return repaired.select(
        "row_id", "raw_data", "data_value", "data_type", "aq_malformed"
    )


def split_measurands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into one row per measurand, without applying repairs."""
    passthrough_columns = ("data_message_guid", "vendor_sensor_id", "message_date")
    rows = packed.split_rows(_read_legacy_messages(spark, data_dir))
    return rows.select(
        "row_id", "measurand_pos", *passthrough_columns, *PACKED_COLUMNS.values()
    )


def legacy_sensor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export repaired, exploded rows as CSV partitioned by sensor, and read the files back."""
    output = export.export_per_sensor(
        _read_legacy_messages(spark, data_dir), new_scratch_path(spark, "export")
    )
    return output.read("sensor_rows")


def legacy_sensor_pivot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of string values per sensor, and return the cells in long format."""
    output = export.pivot_as_text(
        _read_legacy_messages(spark, data_dir), new_scratch_path(spark, "pivot")
    )
    return output.read("cells")


def legacy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors for each row."""
    return audits.row_problems(_read_legacy_messages(spark, data_dir))


def repair_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages for which the load and export repair orders give different results."""
    return audits.order_conflicts(_read_legacy_messages(spark, data_dir))


def packed_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the five packed columns have matching element counts after repair."""
    return audits.length_audit(_read_legacy_messages(spark, data_dir))


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text the store's column length limits would truncate."""
    return audits.truncation_losses(_read_legacy_messages(spark, data_dir))


def sensor_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's name history, with a validity period for each version."""
    return identity.name_periods(_read_legacy_messages(spark, data_dir))


def sensor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices that are linked by renames and reused names."""
    return identity.identity_groups(_read_legacy_messages(spark, data_dir))


def _read_legacy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_messages")
