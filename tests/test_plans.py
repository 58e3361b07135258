"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql.functions import col, lit, md5, repeat, when

from sensorloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    exclude_existing_keys,
)
from sensorloom.plans.analytics import queries as analytics
from sensorloom.plans.analytics import values
from sensorloom.plans.history import queries as history
from sensorloom.plans.legacy import queries as legacy
from sensorloom.plans.store import queries as store
from sensorloom.plans.weather.queries import WEATHER_DAYS
from sensorloom.plans.weather.wide import pivot_hourly_means
from sensorloom.plans.webhook import queries as webhook
from sensorloom.runtime.scratch import checkpoint
from sensorloom.schemas import INPUT_TABLES
from sensorloom.sources.tables import read_table, read_tables, table_path
from tests.support.compare import rows_of
from tests.support.session import get_physical_plan, settings


@pytest.fixture(scope="module")
def folders_dir(sample_dir, tmp_path_factory):
    """Copy each sample table into its own directory to match the layout of large tables."""
    data_dir = str(tmp_path_factory.mktemp("folders"))
    for name in INPUT_TABLES:
        os.mkdir(table_path(data_dir, name))
        shutil.copy(table_path(sample_dir, name), table_path(data_dir, name))
    return data_dir


def count_shuffles(plan):
    return len(re.findall(r"\bExchange \w+partitioning", plan))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (legacy.split_measurands, 0),
        (legacy.repair_order_conflicts, 0),
        (webhook.gateway_status_log, 0),
        (store.readings_newest_1000, 0),
        (analytics.readings_weather_asof, 0),
        (legacy.truncation_audit, 1),
        (history.history_overlay, 1),
        (history.webhook_history_reconcile, 1),
        (analytics.approx_value_quantiles, 1),
    ],
)
def test_number_of_shuffles(spark, folders_dir, query, expected):
    assert count_shuffles(get_physical_plan(query(spark, folders_dir))) == expected


def test_single_payload_file_is_repartitioned_to_default_parallelism(spark, sample_dir):
    posts_df = read_table(spark, sample_dir, "webhook_posts")
    assert posts_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_weather_pivot_uses_one_filtered_scan_and_no_join(spark, sample_dir):
    wide_df = pivot_hourly_means(
        read_table(spark, sample_dir, "weather_polls"), WEATHER_DAYS
    )
    plan = get_physical_plan(wide_df)
    assert (plan.count("FileScan"), count_shuffles(plan), "Join" in plan) == (
        1,
        2,
        False,
    )
    assert "LessThan(poll_time_stamp,2021-09-08)" in get_physical_plan(
        wide_df, "formatted"
    )


def test_payload_is_parsed_once_with_pruned_schema(spark, sample_dir):
    plan = get_physical_plan(history.history_overlay(spark, sample_dir), "formatted")
    assert plan.count('{"documents":') == 1
    assert "DisplayData" not in plan


@pytest.mark.parametrize(
    ("query", "pushed_filter"),
    [
        (analytics.stuck_value_runs, "In(plot_label_id,"),
        (analytics.humidity_rolling_range, "EqualTo(plot_label_id,"),
    ],
)
def test_label_filter_pushdown_and_column_pruning(
    spark, sample_dir, query, pushed_filter
):
    plan = get_physical_plan(query(spark, sample_dir), "formatted")
    assert pushed_filter in plan
    assert "reading_id" not in plan and "Join" not in plan


def test_label_join_fallback_matches_inlined_result(spark, sample_dir, monkeypatch):
    tables = read_tables(spark, sample_dir, "readings", "plot_labels")
    inlined_df = values.with_label(*tables, ["Celsius", "Lux"])
    monkeypatch.setattr(values, "MAX_INLINED_LABEL_IDS", 1)
    joined_df = values.with_label(*tables, ["Celsius", "Lux"])
    assert "Join" in get_physical_plan(joined_df)
    assert rows_of(joined_df, *inlined_df.columns) == rows_of(inlined_df)


@pytest.mark.parametrize(("text_length", "broadcast"), [(10, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, without_broadcasts, text_length, broadcast
):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "50000"}):
        assert (
            "Broadcast"
            in get_physical_plan(lookup_join(spark.range(100), lookup_df, ["id"]))
        ) is broadcast


def test_small_load_does_not_shuffle_existing_keys(spark, sample_dir, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("sensorloom.operators.joins.checkpoint", checkpoint_spy)
    existing_df = read_table(spark, sample_dir, "readings")
    exclude_existing_keys(
        spark.sql("SELECT 'new' AS data_message_guid"),
        existing_df,
        ["data_message_guid"],
    )
    above_join, below_join = plans[-1].split("BroadcastHashJoin")
    assert count_shuffles(above_join) == 1
    assert count_shuffles(below_join[: below_join.index("FileScan")]) == 0


def test_large_lookup_join_splits_skewed_partition(spark, without_broadcasts):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)
