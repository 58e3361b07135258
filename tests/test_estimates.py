"""Tests that approximate reports match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from sensorloom.plans import sql
from sensorloom.plans.access import queries as access
from sensorloom.plans.access.allowlist import heavy_blocked_addresses
from sensorloom.plans.access.sql import BLOCKED_LOGONS
from sensorloom.plans.analytics import activity
from sensorloom.plans.analytics import queries as analytics
from sensorloom.plans.analytics.summaries import QUANTILES
from sensorloom.settings import DayRange
from sensorloom.sinks.table_set import Load
from sensorloom.sources.tables import read_tables
from tests.support import rows
from tests.support.compare import rows_of, fetch_sql_rows
from tests.support.rows import at, table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose cardinality is too high for any of the sketches to be exact."""
    rng = Random(1)
    hosts = [f"host {i}" for i in range(96_000)]
    hosts += ["heavy"] * 2500 + ["just in"] * 1001 + ["just out"] * 499
    rng.shuffle(hosts)
    return rows.write_tables(
        tmp_path_factory.mktemp("crowded"),
        logon_events=(
            {"logon_id": i, "client_host": host} for i, host in enumerate(hosts)
        ),
        sensors=(rows.make_sensor(f"s{i}", "") for i in range(3000)),
        plot_labels=rows.labels("Lux"),
        readings=(
            rows.make_reading(
                f"s{rng.randrange(3100)}",
                "Lux",
                at(seconds=4 * i),
                rng.expovariate(0.01),
            )
            for i in range(60_000)
        ),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        address
        for (address,) in fetch_sql_rows(
            f"SELECT client_ip FROM {BLOCKED_LOGONS}", data_dir
        )
    )
    total = exact_counts.total()
    estimates = rows_of(access.approx_top_blocked_addresses(spark, data_dir))

    assert {
        address for address in exact_counts if exact_counts[address] > 0.01 * total
    } <= {row[0] for row in estimates}
    for address, estimate, blocked_total in estimates:
        assert exact_counts[address] >= 0.005 * total
        assert abs(estimate - exact_counts[address]) <= 0.005 * total
        assert blocked_total == total


def test_heavy_hitters_empty_without_blocked_logons(spark):
    logons_df = table(
        spark, "logon_events", [{"client_host": "10.0.0.1"}, {"client_host": None}]
    )
    allowlist_df = table(spark, "ip_allowlist", [{"ip_address": "10.0.0.*"}])
    assert rows_of(heavy_blocked_addresses(logons_df, allowlist_df)) == []


def test_quantiles_within_error_bounds(spark, data_dir):
    query = f"""
        SELECT plot_label, message_date::DATE, list(value) FROM {sql.NUMERIC_VALUES} GROUP BY ALL"""
    estimates = rows_of(analytics.approx_value_quantiles(spark, data_dir))
    for row, (*group_key, values) in zip(
        estimates, fetch_sql_rows(query, data_dir), strict=True
    ):
        assert row[:3] == (*group_key, len(values))
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip(QUANTILES.values(), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def exact_distinct_counts(data_dir, condition="true"):
    query = f"""
        SELECT network_id, message_date::DATE AS day, count(*), count(DISTINCT data_message_guid),
               count(DISTINCT sensor_id)
        FROM readings JOIN sensors USING (sensor_id) WHERE {condition}
        GROUP BY network_id, ROLLUP (day)"""
    return [
        (*row[:3], *map(close_count, row[3:]))
        for row in fetch_sql_rows(query, data_dir)
    ]


def test_distinct_counts_within_error_bounds(spark, data_dir):
    assert rows_of(
        analytics.approx_daily_distinct(spark, data_dir)
    ) == exact_distinct_counts(data_dir)


def test_stored_sketches_support_date_ranges_and_ignore_duplicates(
    spark, crowded_dir, target
):
    readings_df, sensors_df = read_tables(spark, crowded_dir, "readings", "sensors")
    day_range = DayRange(at(24).date(), at(240).date())

    def store_and_estimate(batch_df, load_name):
        sketch_tables = activity.store_daily_sketches(
            batch_df, sensors_df, target, Load(load_name)
        )
        return activity.estimate_distinct_counts(
            sketch_tables.read(activity.SKETCHES), day_range
        )

    is_late = pmod(F.hash("reading_id"), 10) == 0
    store_and_estimate(readings_df.where(~is_late), "on time")
    for _ in range(2):
        baseline_df = store_and_estimate(readings_df.where(is_late), "late")
    assert rows_of(baseline_df) == exact_distinct_counts(
        crowded_dir, f"day >= '{day_range.start}'"
    )
    reloaded_df = store_and_estimate(
        readings_df.sample(0.3, 1).repartition(5), "stored again"
    )
    assert rows_of(reloaded_df.drop("reading_count")) == rows_of(
        baseline_df.drop("reading_count")
    )
