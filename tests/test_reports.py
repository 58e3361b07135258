"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from sensorloom.plans.analytics import health, outdoors, rooms, summaries
from sensorloom.plans.history import coverage
from sensorloom.plans.models import battery, calibration
from sensorloom.plans.weather import daily
from tests.support import rows
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import (
    at,
    make_page,
    make_poll,
    make_reading,
    make_record,
    table,
)

FIRST, SECOND, THIRD = (at(days=days).date() for days in range(3))


@pytest.fixture
def room(spark):
    """Return a factory for one sensor's readings and labels, given label={hour: value}."""

    def build(**series):
        readings = [
            make_reading("a", label, at(hour), value)
            for label, values in series.items()
            for hour, value in values.items()
        ]
        return table(spark, "readings", readings), table(
            spark, "plot_labels", rows.labels(*series)
        )

    return build


@pytest.fixture
def weather(spark):
    """Return a factory for the site's weather polls, given metric={hour: value}."""

    def build(**series):
        polls = [
            make_poll(m, at(h), float(v)) for m in series for h, v in series[m].items()
        ]
        return table(spark, "weather_polls", polls)

    return build


def test_humidity_bounds_of_40_and_60_percent_are_inclusive(room):
    assert rows_of(
        rooms.excursions(*room(Humidity={0: 40, 1: 39.9, 2: 38, 3: 60, 4: 60.1}))
    ) == [
        ("a", at(1), at(2), at(3), "low", 2, 38.0),
        ("a", at(4), at(4), None, "high", 1, 60.1),
    ]


def test_rolling_humidity_window_spans_24_clock_hours(room):
    assert rows_of(rooms.rolling_humidity(*room(Humidity={0: 10, 23: 30, 24: 50})))[
        1:
    ] == [
        ("a", at(23), 2, 2, 10.0, 30.0, 20.0),
        ("a", at(24), 2, 2, 30.0, 50.0, 40.0),
    ]


def test_gap_of_exactly_45_minutes_ends_session(room):
    assert rows_of(rooms.use_sessions(*room(Motion={0: 1, 0.5: 1, 1: 0, 1.25: 1}))) == [
        ("a", at(0), at(0.5), 2),
        ("a", at(1.25), at(1.25), 1),
    ]


def test_lux_is_forward_filled_across_midnight_for_at_most_two_hours(room):
    assert rows_of(rooms.light_exposure(*room(Lux={23.5: 100, 30: 10, 31: 999}))) == [
        ("a", FIRST, 0.5, 50.0, 50.0),
        ("a", SECOND, 2.5, 160.0, 210.0),
    ]


def test_exactly_1000_ppm_does_not_exceed_co2_threshold(room):
    exposure_df = rooms.co2_exposure(*room(CO2={0: 1000, 1: 1500, 2: 2000, 4: 9999}))
    assert rows_of(exposure_df) == [("a", FIRST, 4.0, 1625.0, 2000.0, 3.0, 2.0)]


def test_daily_health_counts_each_message_once(spark):
    first_readings = [
        make_reading("a", label, at(0), 1) for label in ("Celsius", "Humidity")
    ]
    later_reading = make_reading("a", "Celsius", at(1), 1)
    degraded_status = rows.status(
        later_reading, signal_strength=20.0, battery_level=5, pending_change=True
    )
    status_df = table(
        spark,
        "reading_status",
        [*map(rows.status, first_readings), degraded_status, degraded_status],
    )
    report_df = health.daily_health(
        table(spark, "readings", [*first_readings, later_reading]), status_df
    )
    assert rows_of(report_df) == [("a", FIRST, 2, 1, 5, 3.1, 50.0)]


def test_outage_requires_gap_over_three_times_typical_interval(room):
    readings_df, _ = room(Lux=dict.fromkeys([0, 1, 2, 3, 6, 10], 1))
    assert rows_of(health.outages(readings_df)) == [("a", at(6), at(10), 14_400, 3_600)]


def test_stuck_run_requires_six_equal_values(room):
    values = dict(enumerate([20] * 5 + [21] * 6))
    stuck_runs_df = health.stuck_runs(*room(Celsius=values))
    assert rows_of(stuck_runs_df) == [("a", "Celsius", at(5), at(10), 6, 21.0)]


def test_outlier_score_uses_median_absolute_deviation(room):
    outliers_df = health.outliers(*room(Celsius=dict(enumerate([19, 20, 21, 22, 31]))))
    scores = rows_of(outliers_df, "reading_value", "median_value", "score")
    assert_same_rows(scores, [(31.0, 21.0, 10 / 1.4826)])


def test_hourly_room_means_are_left_joined_to_weather(room, weather):
    tables = *room(Celsius={0: 20, 0.5: 22, 1: 19}, Humidity={0: 50}), weather(
        temperature={0.9: 7}
    )
    assert rows_of(outdoors.hourly_beside_weather(*tables)) == [
        ("a", at(0), 21.0, 50.0, 7.0, None, None),
        ("a", at(1), 19.0, None, None, None, None),
    ]


def test_surface_exactly_at_dew_point_is_condensation_risk(room, weather):
    indoor_tables = room(Celsius={0: 20, 1: 20}, DewPoint={0: 10, 1: 10})
    risk_df = outdoors.condensation_risk(
        *indoor_tables, weather(temperature={0: 0, 1: 4})
    )
    assert rows_of(risk_df) == [("a", FIRST, 2, 1, 0.0)]


def test_temperature_asof_join_has_two_hour_tolerance(room, weather):
    readings_df, _ = room(Lux=dict.fromkeys([0.5, 1, 3, 3.5], 1))
    joined_df = outdoors.with_latest_temperature(
        readings_df, weather(temperature={1: 7})
    )
    actual = rows_of(joined_df, "message_date", "outdoor_temperature")
    assert actual == [(at(0.5), None), (at(1), 7.0), (at(3), 7.0), (at(3.5), None)]


def test_lagged_correlation_detects_two_hour_lag(room, weather):
    outdoor_temps = dict(enumerate([3, 9, 4, 1, 7]))
    indoor_temps = {hour + 2: 20 + value for hour, value in outdoor_temps.items()}
    lags_df = outdoors.lagged_correlations(
        *room(Celsius=indoor_temps), weather(temperature=outdoor_temps)
    )
    assert_same_rows(rows_of(lags_df.where("correlation > 0.99")), [("a", 2, 5, 1.0)])


def test_daily_wind_direction_uses_circular_mean(weather):
    polls_df = weather(
        wind_direction={0: 340, 1: 40}, rainfall={0: 1, 1: 2}, temperature={0: 4, 1: 8}
    )
    summary_df = daily.daily_summary(polls_df.union(polls_df)).drop("device_guid")
    assert_same_rows(rows_of(summary_df), [(FIRST, 6, 4.0, 6.0, 8.0, 3.0, None, 10.0)])


def test_day_without_polls_is_flagged_missing(weather):
    coverage_df = daily.request_coverage(weather(solar={0: 1, 48: "nan"})).where(
        "metric = 'solar'"
    )
    actual = rows_of(coverage_df, "request_day", "polls", "usable_polls", "missing")
    assert actual == [(FIRST, 1, 1, False), (SECOND, 0, 0, True), (THIRD, 1, 0, False)]


def test_history_days_are_classified_as_partial_missing_or_complete(spark):
    pages = [
        make_page(1, [make_record(1)]),
        make_page(2, [], http_status=500),
        make_page(3, [], request_day=THIRD),
    ]
    coverage_df = coverage.day_coverage(table(spark, "history_pages", pages))
    actual = rows_of(coverage_df, "request_day", "record_count", "coverage")
    assert actual == [
        (FIRST, 1, "partial"),
        (SECOND, 0, "missing"),
        (THIRD, 0, "complete"),
    ]


def test_radio_links_coverage_zones_and_registry_audit(spark):
    records = [
        *(make_record(1), make_record(1), make_record(2, SignalStrength=40)),
        make_record(3, GatewayID=51),
        make_record(4, SensorID=8, GatewayID=52),
        make_record(5, SensorID=8, GatewayID=-1),
    ]
    pages_df = table(spark, "history_pages", [make_page(1, records)])
    assert rows_of(coverage.radio_links(pages_df)) == [
        (7, 50, 2, 40.0, 60.0),
        (7, 51, 1, 80.0, 80.0),
        (8, 52, 1, 80.0, 80.0),
    ]
    zones = rows_of(
        coverage.coverage_zones(pages_df), "gateway_id", "zone_id", "sole_sensors"
    )
    assert zones == [(50, 50, 0), (51, 50, 0), (52, 52, 1)]
    audit_df = coverage.registry_audit(
        table(spark, "device_lists", rows.device_lists()), pages_df
    )
    assert rows_of(audit_df, "messages", "standing") == [(2, "unlisted"), (3, "active")]


def test_battery_level_rise_of_exactly_20_is_not_a_replacement(spark):
    levels = {
        (sensor, day): level
        for sensor, initial_level in (("kept", 80), ("changed", 79))
        for day, level in enumerate([initial_level, *range(100, 90, -1)])
    }
    readings = [make_reading(sensor, "Lux", at(days=day), 1) for sensor, day in levels]
    status_rows = [
        rows.status(row, battery_level=n) for row, n in zip(readings, levels.values())
    ]
    tables = table(spark, "readings", readings), table(
        spark, "reading_status", status_rows
    )
    replaced_forecast, unreplaced_forecast = rows_of(battery.battery_forecasts(*tables))
    assert_same_rows([replaced_forecast], [("changed", 10, at(24), 1.0, 91.0)])
    assert unreplaced_forecast[:3] == ("kept", 11, at(0))


def test_drifting_sensor_is_flagged_for_calibration(spark, room):
    readings_df, labels_df = room(Celsius={0: 20.5, 24: 22})
    checks = [
        {"sensor_id": "a", "checked_at": at(h), "reference_celsius": 20}
        for h in (0, 0, 9, 24)
    ]
    annex_df = table(spark, "annex_readings", [])
    checks_df = table(spark, "spot_checks", checks)
    report_df = calibration.calibration_report(
        readings_df, annex_df, labels_df, checks_df
    )
    assert_same_rows(rows_of(report_df), [("a", 2, 1.25, 1.5, at(24), 2.0, True)])


def test_resampled_grid_from_1970_is_complete_and_spread_across_partitions(room):
    hours = int((at(0) - datetime(1970, 1, 1)).total_seconds()) // 3600
    grid_df = summaries.resample_readings(*room(Lux={-hours: 1, 0: 2}))
    partition_sizes = [
        count for _, count in rows_of(grid_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == hours + 1 and max(partition_sizes) < hours / 4
