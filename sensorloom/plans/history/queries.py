"""Run the history jobs on a directory of input tables. Jobs that write use a new scratch path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.history import backfill, coverage, export, merge, pivot, reconcile
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.settings import DayRange
from sensorloom.sources.history import gateway_list, sensor_list
from sensorloom.sources.tables import read_table, read_tables

# Date range of the site's history to process.
HISTORY_DAYS = DayRange(date(2019, 9, 3), date(2022, 1, 13))


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pages as flat CSV records, and read the files back."""
    pages = read_table(spark, data_dir, "history_pages")
    return export.export_history(
        pages, new_scratch_path(spark, "export"), HISTORY_DAYS
    ).read("records")


def history_merge_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both pulls, enrich them with device metadata, and read the output back."""
    tables = read_tables(spark, data_dir, "history_pages", "device_lists")
    return merge.merge_history(
        *tables, new_scratch_path(spark, "merged"), HISTORY_DAYS
    ).read("messages")


def history_sensor_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of sums per sensor, and return the cells in long format."""
    tables = read_tables(spark, data_dir, "history_pages", "device_lists")
    return pivot.pivot_history(
        *tables, new_scratch_path(spark, "pivot"), days=HISTORY_DAYS
    ).read("cells")


def history_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer pull into the older one, column by column."""
    return merge.overlay_pulls(read_table(spark, data_dir, "history_pages"))


def history_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days of each pull and network are complete, so that a fetch can resume."""
    return coverage.day_coverage(read_table(spark, data_dir, "history_pages"))


def vendor_sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each sensor in the vendor's sensor list."""
    return sensor_list(read_table(spark, data_dir, "device_lists"))


def vendor_gateway_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each gateway in the vendor's gateway list."""
    return gateway_list(read_table(spark, data_dir, "device_lists"))


def radio_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and signal strength for each sensor-gateway pair."""
    return coverage.radio_links(read_table(spark, data_dir, "history_pages"))


def sensor_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vendor's sensor list with the sensors that appear in the history."""
    return coverage.registry_audit(
        *read_tables(spark, data_dir, "device_lists", "history_pages")
    )


def gateway_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gateways into zones of overlapping radio coverage."""
    return coverage.coverage_zones(read_table(spark, data_dir, "history_pages"))


def webhook_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile webhook and history data, flagging missing and mismatched messages."""
    return reconcile.reconcile(
        *read_tables(spark, data_dir, "webhook_posts", "history_pages")
    )


def unified_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three sources into a deduplicated message log, and read the log back."""
    tables = read_tables(
        spark, data_dir, "legacy_messages", "webhook_posts", "history_pages"
    )
    output = reconcile.write_message_log(
        *tables, new_scratch_path(spark, "log"), HISTORY_DAYS
    )
    return output.read("messages").drop("message_day")
