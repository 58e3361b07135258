"""Coverage reports for the fetched history, by day, sensor and gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    pmod,
    sequence,
    size,
    when,
)

from sensorloom.operators.components import linked_groups
from sensorloom.operators.frames import filter_not_null
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import GUID
from sensorloom.sources.history import parse_history_records, parse_pages, sensor_list

SENSOR = "vendor_sensor_id"

# Networks are hashed into this many salt buckets; the pulls' date ranges are replicated to each.
_CALENDAR_SALT_BUCKETS = 256


def day_coverage(pages: DataFrame) -> DataFrame:
    """Report fetch completeness for every pull, network and day in the pull's date range."""
    request_keys = ["pull_no", "network_id", "request_day"]
    is_valid = isnull("problem")
    request_stats = checkpoint(
        parse_pages(pages, [SENSOR])
        .groupBy(*request_keys)
        .agg(
            count("*").alias("page_count"),
            count_if(~is_valid).alias("bad_pages"),
            F.sum(when(is_valid, size("Result"))).alias("record_count"),
        )
    )
    coverage = (
        when(col("page_count") == 0, "missing")
        .when(col("bad_pages") == col("page_count"), "failed")
        .when(col("bad_pages") > 0, "partial")
        .otherwise("complete")
    )
    all_request_stats = (
        _build_expected_requests(request_stats)
        .join(request_stats, request_keys, "left")
        .fillna(0)
    )
    return all_request_stats.withColumn("coverage", coverage)


def registry_audit(device_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Reconcile the device lists with the message history.

    Each sensor is classified as ``active``, ``silent`` (listed but not reporting) or ``unlisted``
    (reporting but not listed).
    """
    message_counts = (
        filter_not_null(parse_history_records(pages, [SENSOR, GUID]), SENSOR)
        .groupBy(SENSOR)
        .agg(countDistinct(lower(GUID)).alias("messages"))
    )
    listed_sensors = sensor_list(device_lists).withColumn("listed", lit(True))
    status = when(isnull("listed"), "unlisted").when(isnull("messages"), "silent")
    return listed_sensors.join(message_counts, SENSOR, "full").select(
        SENSOR,
        "sensor_name",
        "application_id",
        "account_id",
        coalesce("messages", lit(0)).alias("messages"),
        status.otherwise("active").alias("standing"),
    )


def coverage_zones(pages: DataFrame) -> DataFrame:
    """Group gateways into zones, the connected components formed by shared sensors."""
    edges = filter_not_null(
        parse_history_records(pages, [SENSOR, "gateway_id"]), SENSOR
    )
    zones = linked_groups(edges.where(col("gateway_id") > 0), "gateway_id", SENSOR)
    return zones.withColumnsRenamed(
        {
            "group_id": "zone_id",
            "group_members": "zone_gateways",
            "group_links": "zone_sensors",
            "own_links": "sole_sensors",
        }
    )


def radio_links(pages: DataFrame) -> DataFrame:
    """Deduplicate messages, then aggregate counts and signal strength per sensor and gateway."""
    link_keys = [SENSOR, "gateway_id"]
    records = filter_not_null(
        parse_history_records(pages, [*link_keys, GUID, "signal_strength"]),
        SENSOR,
        GUID,
    )
    messages = (
        records.where(col("gateway_id") > 0)
        .groupBy(*link_keys, lower(GUID))
        .agg(F.max("signal_strength").alias("signal"))
    )
    return messages.groupBy(*link_keys).agg(
        count("*").alias("messages"),
        F.min("signal").alias("min_signal"),
        avg("signal").alias("mean_signal"),
    )


def _build_expected_requests(request_stats: DataFrame) -> DataFrame:
    """Generate every request that the pulls should have made.

    This is inherently a Cartesian product of pulls, networks and days. Salting the join
    distributes it across tasks.
    """
    date_ranges = (
        request_stats.groupBy("pull_no")
        .agg(
            F.min("request_day").alias("first_day"),
            F.max("request_day").alias("last_day"),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(_CALENDAR_SALT_BUCKETS - 1))))
    )
    networks = request_stats.select("network_id").distinct()
    salted_networks = networks.withColumn(
        "lane", pmod(F.hash("network_id"), _CALENDAR_SALT_BUCKETS)
    )
    return salted_networks.join(date_ranges, "lane").select(
        "pull_no",
        "network_id",
        explode(sequence("first_day", "last_day")).alias("request_day"),
    )
