"""Model tests using holdout data and synthetic sensor readings with injected faults."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, pmod, to_date

from sensorloom.functions.times import timestamp_literal
from sensorloom.operators.resample import interpolate_hours
from sensorloom.plans.analytics.sql import HOURLY_MEANS
from sensorloom.plans.analytics.values import SERIES_KEYS, aggregate_hourly_means
from sensorloom.plans.models import (
    calibration,
    clocks,
    faults,
    humidity,
    imputation,
    profiles,
    queries,
)
from sensorloom.sinks.table_set import TableSet
from sensorloom.sources.tables import read_tables
from tests.support import rows
from tests.support.compare import assert_same_rows, rows_of, fetch_sql_rows
from tests.support.rows import at, make_poll, make_reading, table


def daily_wave(hour, peak_hour=14):
    return math.cos((hour - peak_hour) * math.tau / 24)


def mean_absolute_error(df, prediction_col, actual_col):
    return df.agg(avg(F.abs(col(prediction_col) - col(actual_col)))).first()[0]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_forecast_is_finite_for_every_holdout_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    holdout_sql = f"""
        WITH means AS (FROM {HOURLY_MEANS} WHERE plot_label = 'Humidity')
        SELECT sensor_id, this.hour_start, this.mean_value, before.mean_value
        FROM means this JOIN means before USING (sensor_id)
        WHERE before.hour_start = this.hour_start - INTERVAL 1 HOUR
          AND this.hour_start >= '{queries.HOLDOUT_START_DATE}'"""
    forecasts = rows_of(queries.humidity_next_hour_forecast(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in forecasts], fetch_sql_rows(holdout_sql, data_dir)
    )
    assert forecasts and all(math.isfinite(row[-1]) for row in forecasts)


def test_forecast_outperforms_previous_hour_baseline(spark, sample_dir):
    forecasts_df = queries.humidity_next_hour_forecast(spark, sample_dir)
    model_mae, baseline_mae = (
        mean_absolute_error(forecasts_df, column, "actual_mean")
        for column in ("forecast_mean", "previous_mean")
    )
    assert model_mae < 0.9 * baseline_mae


def test_forecast_has_no_leakage_from_target_or_future_hours(spark, tmp_path):
    def train_and_forecast(model_name, future_shift):
        values = {
            hour: 50 + 5 * daily_wave(hour) + future_shift * (hour >= 60)
            for hour in range(72)
        }
        readings_df = table(
            spark,
            "readings",
            [make_reading("a", "Humidity", at(h), v) for h, v in values.items()],
        )
        features_df = humidity.build_forecast_features(
            readings_df, table(spark, "plot_labels", rows.labels("Humidity"))
        )
        humidity.train_forecaster(
            features_df, at(48).date(), str(tmp_path / model_name)
        )
        return dict(
            rows_of(
                humidity.forecast(features_df, str(tmp_path / model_name)),
                "hour_start",
                "forecast_mean",
            )
        )

    baseline = train_and_forecast("plain", 0)
    shifted = train_and_forecast("shifted", 2)
    assert all(
        baseline[at(hour)] == pytest.approx(shifted[at(hour)]) for hour in range(1, 61)
    )
    assert baseline[at(72)] == pytest.approx(50 + 5 * daily_wave(72), abs=0.1)


def test_forecast_falls_back_to_previous_hour_without_training_data(spark, tmp_path):
    readings = [
        make_reading("a", "Humidity", at(200 + hour), 50.0 + hour) for hour in range(3)
    ]
    data_dir = rows.write_tables(
        tmp_path, readings=readings, plot_labels=rows.labels("Humidity")
    )
    forecasts_df = queries.humidity_next_hour_forecast(spark, data_dir)
    assert rows_of(forecasts_df, "forecast_mean") == [(50.0,), (51.0,)]


def best_kmeans_cost(points, num_clusters, num_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            min_sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(100):
            assignments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[assignments == cluster].mean(0) for cluster in set(assignments)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(2).min(1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    slot_means_sql = f"""
        SELECT sensor_id, sum(n)::BIGINT, list(mean ORDER BY slot) FROM (
            SELECT sensor_id, hour(hour_start) // 3 AS slot, sum(value_count) AS n,
                   sum(mean_value * value_count) / n AS mean
            FROM {HOURLY_MEANS} WHERE plot_label = 'Celsius' GROUP BY 1, 2)
        GROUP BY 1 HAVING count(*) = 8"""
    expected = fetch_sql_rows(slot_means_sql, data_dir)
    actual = rows_of(queries.sensor_profile_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    points = np.array([row[2] for row in expected])
    points -= points.mean(1, keepdims=True)
    assignments, distances = (
        np.array([row[column] for row in actual]) for column in (2, 3)
    )
    centroids = np.array(
        [points[assignments == cluster].mean(0) for cluster in range(4)]
    )
    assert set(assignments) == {0, 1, 2, 3}
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[assignments], axis=1), abs=1e-8
    )
    assert (distances**2).sum() <= 1.25 * best_kmeans_cost(points, 4)


def test_cluster_count_is_capped_at_number_of_distinct_profiles(spark, target):
    sensor_params = {"cool": (15.1, 14), "warm": (22.7, 14), "night": (20.0, 2)}
    readings = [
        make_reading(
            sensor_id,
            "Celsius",
            at(hour),
            base_temp + round(daily_wave(hour, peak_hour), 1),
        )
        for sensor_id, (base_temp, peak_hour) in sensor_params.items()
        for hour in range(24)
    ]
    readings.append(make_reading("incomplete", "Celsius", at(0), 20.0))
    labels_df = table(spark, "plot_labels", rows.labels("Celsius"))
    profiles_df = profiles.build_daily_profiles(
        table(spark, "readings", readings), labels_df
    )
    clusters = dict(
        rows_of(
            profiles.cluster_profiles(profiles_df, target), "sensor_id", "cluster_id"
        )
    )

    assert clusters == {"cool": 0, "warm": 0, "night": 1}
    centroids_df = TableSet(spark, target, profiles.CENTROID_TABLES).read(
        profiles.CENTROIDS
    )
    assert rows_of(centroids_df, "cluster_id", "sensors") == [(0, 2), (1, 1)]


def test_injected_faults_are_classified_and_hot_weather_is_not_flagged(spark):
    rng, faulty_day, hot_day = Random(1), 6, 3
    outdoor_temps = {
        hour: 12 + 4 * daily_wave(hour) + 12 * (hour // 24 == hot_day)
        for hour in range(14 * 24)
    }
    symptoms = (*faults.VALUE_SYMPTOMS, *faults.STATUS_SYMPTOMS)
    readings, status_rows = [], []
    for sensor_id in ("healthy", *symptoms):
        for hour, outdoor_temp in outdoor_temps.items():
            fault = sensor_id if hour // 24 == faulty_day else None
            value = 16 + 0.3 * outdoor_temp + rng.gauss(0, 0.2)
            faulty_values = {
                "drift": value + 3,
                "spike": value + 9 * (hour % 24 == 5),
                "stuck": 19.6,
                "garbled": "Error",
            }
            if fault != "silence":
                readings.append(
                    make_reading(
                        sensor_id, "Celsius", at(hour), faulty_values.get(fault, value)
                    )
                )
                signal = rng.gauss(40 if fault == "weak_signal" else 80, 4)
                voltage = 2.4 if fault == "low_voltage" else 3.0
                status_rows.append(
                    rows.status(readings[-1], signal_strength=signal, voltage=voltage)
                )

    scores_df = faults.fault_scores(
        table(spark, "readings", readings),
        table(spark, "reading_status", status_rows),
        table(spark, "plot_labels", rows.labels("Celsius")),
        table(
            spark,
            "weather_polls",
            [make_poll("temperature", at(h), v) for h, v in outdoor_temps.items()],
        ),
    )
    flagged_rows = rows_of(
        scores_df.where("suspect"), "sensor_id", "reading_day", "main_symptom"
    )
    assert flagged_rows == [
        (name, at(24 * faulty_day).date(), name) for name in sorted(symptoms)
    ]


def test_persistent_faults_are_flagged_from_onset(spark):
    rng = Random(3)
    error_fns = {
        "healthy": lambda day: 0,
        "no status": lambda day: 0,
        "dead": lambda day: 0 if day < 20 else None,
        "short": lambda day: 0 if day >= 27.5 else None,
        "step": lambda day: 10 * (day >= 12),
        "late ramp": lambda day: 20 * max(day - 12, 0) / 16,
        "ramp": lambda day: 20 * day / 28,
    }
    readings = [
        make_reading(
            sensor_id,
            "Celsius",
            at(hour),
            20 + daily_wave(hour) + rng.gauss(0, 0.2) + error,
        )
        for sensor_id, error_fn in error_fns.items()
        for hour in range(28 * 24)
        if (error := error_fn(hour / 24)) is not None
    ]
    readings.append(make_reading("healthy", "Celsius", at(-900), 20.0))
    status_rows = [
        rows.status(row) for row in readings if row["sensor_id"] != "no status"
    ]
    scores = faults.fault_scores(
        table(spark, "readings", readings),
        table(spark, "reading_status", status_rows),
        table(spark, "plot_labels", rows.labels("Celsius")),
        table(spark, "weather_polls", []),
    ).collect()

    def get_flagged_days(sensor_id):
        flagged_rows = (
            row for row in scores if row.sensor_id == sensor_id and row.suspect
        )
        return {(row.reading_day - at(0).date()).days for row in flagged_rows}

    assert (
        get_flagged_days("healthy")
        == get_flagged_days("no status")
        == get_flagged_days("short")
        == set()
    )
    assert get_flagged_days("step") == set(range(12, 28)) and get_flagged_days(
        "dead"
    ) == set(range(20, 28))
    assert set(range(13, 28)) <= get_flagged_days("late ramp") <= set(range(12, 28))
    assert set(range(3, 28)) <= get_flagged_days("ramp") <= set(range(1, 28))
    assert [row.drift_score for row in scores if row.sensor_id == "short"] == [None]


def test_drift_scores_agree_with_spot_checks(spark, sample_dir):
    annex_df, labels_df, spot_checks_df = read_tables(
        spark, sample_dir, "annex_readings", "plot_labels", "spot_checks"
    )
    offsets_df = calibration.compute_spot_check_offsets(
        calibration.convert_annex_to_store_tables(annex_df)[0],
        labels_df,
        spot_checks_df,
    )
    by_sensor_day = offsets_df.groupBy(
        "sensor_id", to_date("checked_at").alias("reading_day")
    )
    evaluation_df = by_sensor_day.agg(F.abs(median("offset")).alias("off")).join(
        queries.annex_fault_scores(spark, sample_dir), faults.SENSOR_DAY_KEYS
    )
    actual = rows_of(evaluation_df.select("off", col("drift_score") > 4))
    assert (
        np.mean([bool(has_drift) for offset, has_drift in actual if offset > 2]) > 0.8
    )
    assert (
        np.mean([bool(has_drift) for offset, has_drift in actual if offset < 0.7]) < 0.1
    )


def test_fault_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = rows_of(
        queries.sensor_fault_scores(spark, awkward_dir),
        *faults.SENSOR_DAY_KEYS,
        "fault_score",
    )
    assert len({row[:2] for row in scores}) == len(scores) > 0
    assert all(0 <= row[2] < math.inf for row in scores)


def test_outage_is_imputed_from_peer_sensors(spark):
    rng = Random(2)
    heating = np.cumsum([rng.gauss(0, 0.5) for _ in range(240)])
    outage_hours = range(100, 130)
    short_gap_hours = (50, 51)
    ground_truth = {hour: float(18 + 2 * heating[hour]) for hour in range(240)}
    readings = [
        make_reading("a", "Celsius", at(h), v)
        for h, v in ground_truth.items()
        if h not in (*outage_hours, *short_gap_hours)
    ]
    readings += [
        make_reading(
            peer,
            "Celsius",
            at(hour),
            float(base_temp + heating[hour] + rng.gauss(0, 0.1)),
        )
        for peer, base_temp in (("b", 15), ("c", 25), ("elsewhere", 20))
        for hour in ground_truth
    ]
    sensors = [
        *(rows.make_sensor(name, name) for name in "abc"),
        rows.make_sensor("elsewhere", "", network_id=9),
    ]
    estimates_df = imputation.outage_estimates(
        table(spark, "readings", readings),
        table(spark, "sensors", sensors),
        table(spark, "plot_labels", rows.labels("Celsius")),
        table(spark, "weather_polls", []),
    )
    assert rows_of(estimates_df.drop("plot_label", "expected_error")) == [
        ("a", at(hour), pytest.approx(ground_truth[hour], abs=0.7), 30, 2)
        for hour in outage_hours
    ]


def test_imputation_ignores_clock_faults_and_fills_ongoing_outage(spark):
    readings_df = table(
        spark,
        "readings",
        [
            *(
                make_reading("a", "Celsius", at(h), 20 + daily_wave(h))
                for h in (-450_000, *range(90))
            ),
            *(
                make_reading("b", "Celsius", at(h), 15 + daily_wave(h))
                for h in (*range(100), 5_000)
            ),
        ],
    )
    estimates_df = imputation.outage_estimates(
        readings_df,
        table(spark, "sensors", [rows.make_sensor(name, name) for name in "ab"]),
        table(spark, "plot_labels", rows.labels("Celsius")),
        table(spark, "weather_polls", []),
    )
    assert rows_of(estimates_df, "sensor_id", "hour_start", "estimated_value") == [
        ("a", at(hour), pytest.approx(20 + daily_wave(hour), abs=0.1))
        for hour in range(90, 100)
    ]
    expected_faults = [
        ("a", 1, at(-450_000), at(-450_000)),
        ("b", 1, at(5_000), at(5_000)),
    ]
    assert rows_of(clocks.clock_faults(readings_df)) == expected_faults


def test_partial_first_and_last_days_are_not_clock_faults(spark):
    valid_hours, outlier_hour = range(-1, 49), 100
    readings_df = table(
        spark,
        "readings",
        [make_reading("a", "Celsius", at(h), 20) for h in (*valid_hours, outlier_hour)],
    )
    valid_df, _ = clocks.drop_clock_faults(
        readings_df.withColumnRenamed("message_date", "hour_start")
    )
    assert sorted(rows_of(valid_df, "hour_start")) == [(at(h),) for h in valid_hours]
    assert rows_of(clocks.clock_faults(readings_df)) == [
        ("a", 1, at(outlier_hour), at(outlier_hour))
    ]


def test_imputation_outperforms_baselines_with_calibrated_error_estimates(
    spark, sample_dir
):
    readings_df, sensors_df, labels_df, polls_df = read_tables(
        spark, sample_dir, "readings", "sensors", "plot_labels", "weather_polls"
    )
    in_outage = (col("message_date") >= timestamp_literal(at(54))) & (
        col("message_date") < timestamp_literal(at(72))
    )
    is_masked = in_outage & (pmod(F.hash("sensor_id"), 3) == 0)
    observed_df = aggregate_hourly_means(readings_df.where(~is_masked), labels_df)
    series_means_df = observed_df.groupBy(*SERIES_KEYS).agg(
        avg("mean_value").alias("usual")
    )
    interpolated_df = interpolate_hours(
        observed_df, SERIES_KEYS, "hour_start", "mean_value", 99
    )
    evaluation_pdf = (
        imputation.outage_estimates(
            readings_df.where(~is_masked), sensors_df, labels_df, polls_df
        )
        .join(
            aggregate_hourly_means(readings_df.where(is_masked), labels_df),
            [*SERIES_KEYS, "hour_start"],
        )
        .join(
            interpolated_df.withColumnRenamed("mean_value", "line"),
            [*SERIES_KEYS, "hour_start"],
        )
        .join(series_means_df, list(SERIES_KEYS))
        .toPandas()
    )
    abs_errors = (
        evaluation_pdf[["estimated_value", "usual", "line"]]
        .sub(evaluation_pdf.mean_value, axis=0)
        .abs()
    )
    mae_by_label = abs_errors.groupby(evaluation_pdf.plot_label).mean()
    celsius_mae = mae_by_label.loc["Celsius"]
    assert celsius_mae.estimated_value < 0.7 * min(celsius_mae.usual, celsius_mae.line)
    assert (mae_by_label.estimated_value <= 1.2 * mae_by_label.line).all(), mae_by_label
    assert (
        0.8
        < (abs_errors.estimated_value <= 2 * evaluation_pdf.expected_error).mean()
        < 0.995
    )


def test_imputed_values_are_finite_on_edge_case_data(spark, awkward_dir):
    estimates_df = queries.sensor_gap_imputation(spark, awkward_dir)
    actual = rows_of(
        estimates_df, *SERIES_KEYS, "hour_start", "estimated_value", "expected_error"
    )
    assert len({row[:3] for row in actual}) == len(actual) > 0
    assert all(math.isfinite(value) for row in actual for value in row[3:])
