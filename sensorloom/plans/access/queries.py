"""Run the logon jobs on a directory of input tables. Jobs that write use a new scratch path."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.functions.times import timestamp_literal
from sensorloom.plans.access.allowlist import (
    COUNTER_TABLES,
    COUNTERS,
    classify_logons,
    heavy_blocked_addresses,
    merge_attempts,
)
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.sinks.table_set import Load, TableSet
from sensorloom.sources.tables import read_tables

# Start date of the second of two incremental loads.
SECOND_LOAD_FROM = date(2021, 9, 5)


def logon_allowlist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logon as an exact allowlist match, a range match, or blocked."""
    classified_df = classify_logons(
        *read_tables(spark, data_dir, "logon_events", "ip_allowlist")
    )
    return classified_df.select("logon_id", "client_ip", "address_range", "verdict")


def logon_attempts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two loads into the attempt counters and return the counts after each load."""
    logons, allowlist = read_tables(spark, data_dir, "logon_events", "ip_allowlist")
    in_second_load = col("logon_at") >= timestamp_literal(SECOND_LOAD_FROM)
    tables = TableSet(spark, new_scratch_path(spark, "attempts"), COUNTER_TABLES)
    merge_attempts(tables, logons.where(~in_second_load), Load("logons", 1), allowlist)
    initial_counts_df = tables.read(COUNTERS).select(
        "client_ip", col("attempts").alias("attempts_before")
    )
    merge_attempts(tables, logons.where(in_second_load), Load("logons", 2), allowlist)
    joined_df = (
        tables.read(COUNTERS)
        .join(initial_counts_df, "client_ip", "left")
        .fillna({"attempts_before": 0})
    )
    return joined_df.select("client_ip", "attempts_before", "attempts")


def approx_top_blocked_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for more than 1% of blocked logons."""
    return heavy_blocked_addresses(
        *read_tables(spark, data_dir, "logon_events", "ip_allowlist")
    )
