"""Check logons against the IP allowlist and count blocked attempts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, when

from sensorloom.functions.addresses import (
    normalize_address,
    subnet_wildcard,
    client_address,
)
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import broadcast_if_small
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import LONG, STRING, TIMESTAMP, struct
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sinks.upsert import upsert


def _merge_counters(partials: DataFrame) -> DataFrame:
    return partials.groupBy("client_ip").agg(
        F.sum("attempts").alias("attempts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


COUNTERS = "blocked_addresses"
COUNTER_TABLES = {
    COUNTERS: Table(
        struct(
            client_ip=STRING, attempts=LONG, first_seen=TIMESTAMP, last_seen=TIMESTAMP
        ),
        combine=_merge_counters,
    )
}

# The sketch tracks this many addresses per potential heavy hitter, which keeps its error below
# 5% of the requested share.
_SKETCH_ITEMS_PER_CANDIDATE = 100
# Report addresses that reach this fraction of the requested share, so that estimation error
# cannot cause false negatives.
_REPORTING_MARGIN = 0.75


def classify_logons(logons: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add ``client_ip``, its ``address_range`` and a ``verdict``: exact, range or blocked.

    Allowlist entries are literal strings, not patterns, so two equi-joins are sufficient.
    """
    entries_df = filter_not_null(allowlist, "ip_address").select(
        normalize_address("ip_address").alias("entry")
    )
    lookup_df = broadcast_if_small(
        checkpoint(entries_df.distinct().withColumn("listed", lit(True)))
    )
    verdict = (
        when(col("_exact"), "exact").when(col("_range"), "range").otherwise("blocked")
    )
    return (
        logons.withColumn("client_ip", client_address("client_host"))
        .withColumn("address_range", subnet_wildcard("client_ip"))
        .join(lookup_df.toDF("client_ip", "_exact"), "client_ip", "left")
        .join(lookup_df.toDF("address_range", "_range"), "address_range", "left")
        .select(*logons.columns, "client_ip", "address_range", verdict.alias("verdict"))
    )


def get_blocked_logons(logons: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return logons with a non-null host that does not match the allowlist."""
    classified_df = classify_logons(filter_not_null(logons, "client_host"), allowlist)
    return classified_df.where(col("verdict") == "blocked")


def merge_attempts(
    tables: TableSet, logons: DataFrame, load: Load, allowlist: DataFrame
) -> None:
    """Upsert a load's blocked logons into ``COUNTER_TABLES``, incrementing existing counters."""
    attempts_df = get_blocked_logons(logons, allowlist).select(
        "client_ip",
        lit(1).alias("attempts"),
        col("logon_at").alias("first_seen"),
        col("logon_at").alias("last_seen"),
    )
    upsert(tables, COUNTERS, attempts_df, load)


def heavy_blocked_addresses(
    logons: DataFrame, allowlist: DataFrame, share: float = 0.01
) -> DataFrame:
    """Return all addresses with more than ``share`` of blocked logons, and none below ``share / 2``.

    Each task keeps a fixed-size frequent-items sketch, which avoids a shuffle by address.
    """
    threshold = _REPORTING_MARGIN * share
    sketch_sizes = math.ceil(2 / share), math.ceil(_SKETCH_ITEMS_PER_CANDIDATE / share)
    top_k = call_function("approx_top_k", col("client_ip"), *map(lit, sketch_sizes))
    return (
        get_blocked_logons(logons, allowlist)
        .agg(top_k.alias("top"), count("*").alias("blocked_total"))
        .select(inline("top").alias("client_ip", "estimated_attempts"), "blocked_total")
        .where(col("estimated_attempts") >= col("blocked_total") * threshold)
    )
