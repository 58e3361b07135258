"""Run the webhook jobs on a directory of input tables. Jobs that write use a new scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from sensorloom.plans.webhook import archive, fields, gateways
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.sources.tables import read_table


def webhook_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all posts, and read back the raw sensor messages."""
    output = archive.archive_posts(
        _read_posts(spark, data_dir), new_scratch_path(spark, "archive")
    )
    return output.read("sensor_messages")


def webhook_flatten_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all posts into name-value rows, and read the CSV files back."""
    return archive.flatten_posts(
        _read_posts(spark, data_dir), new_scratch_path(spark, "cells")
    ).read("cells")


def gateway_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's gateway message, and check its reported message count."""
    return gateways.status_log(_read_posts(spark, data_dir))


def delivery_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the first-delivery lag of messages per gateway and day."""
    return gateways.delivery_lags(_read_posts(spark, data_dir))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "webhook_posts")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw JSON payloads to dotted paths, and read back the profile of every field."""
    sources = {
        name: read_table(spark, data_dir, name) for name in fields.PAYLOAD_SOURCES
    }
    return fields.write_payload_profiles(
        sources, new_scratch_path(spark, "fields")
    ).read(fields.PROFILE_TABLE_NAME)
