"""Run the models on a directory of input tables, saving any artifacts to a new scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorloom.functions.times import timestamp_literal
from sensorloom.operators.frames import filter_not_null
from sensorloom.plans.models import (
    battery,
    calibration,
    clocks,
    faults,
    humidity,
    imputation,
    profiles,
    temperature,
)
from sensorloom.runtime.scratch import checkpoint, new_scratch_path
from sensorloom.sources.tables import read_tables

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2021, 9, 7)


def indoor_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each room's temperature on the weather and evaluate on the holdout set."""
    tables = read_tables(spark, data_dir, "readings", "plot_labels", "weather_polls")
    return temperature.temperature_fits(*tables, HOLDOUT_START_DATE)


def humidity_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the humidity model, then reload it to forecast the holdout set."""
    tables = read_tables(spark, data_dir, "readings", "plot_labels")
    features_df = checkpoint(
        filter_not_null(humidity.build_forecast_features(*tables), "actual_mean")
    )
    model_path = new_scratch_path(spark, "forecaster")
    humidity.train_forecaster(features_df, HOLDOUT_START_DATE, model_path)
    return humidity.forecast(
        features_df.where(col("hour_start") >= timestamp_literal(HOLDOUT_START_DATE)),
        model_path,
    )


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's drain rate since its last battery replacement and forecast the days left."""
    return battery.battery_forecasts(
        *read_tables(spark, data_dir, "readings", "reading_status")
    )


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rooms into four clusters by their daily temperature profile."""
    profiles_df = profiles.build_daily_profiles(
        *read_tables(spark, data_dir, "readings", "plot_labels")
    )
    return profiles.cluster_profiles(profiles_df, new_scratch_path(spark, "clusters"))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor per day for drift, spikes, stuck or garbled values and degraded status."""
    table_names = ("readings", "reading_status", "plot_labels", "weather_polls")
    return faults.fault_scores(*read_tables(spark, data_dir, *table_names))


def sensor_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute hourly values during long outages from peers, weather and boundary residuals."""
    table_names = ("readings", "sensors", "plot_labels", "weather_polls")
    return imputation.outage_estimates(*read_tables(spark, data_dir, *table_names))


def annex_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the store's daily fault scoring to the older sensors in the annex."""
    annex_df, *other_tables = read_tables(
        spark, data_dir, "annex_readings", "plot_labels", "weather_polls"
    )
    return faults.fault_scores(
        *calibration.convert_annex_to_store_tables(annex_df), *other_tables
    )


def sensor_calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature sensors with the spot checks and flag those that need calibration."""
    table_names = ("readings", "annex_readings", "plot_labels", "spot_checks")
    return calibration.calibration_report(*read_tables(spark, data_dir, *table_names))


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors whose faulty clocks dated readings outside the store's covered date range."""
    return clocks.clock_faults(*read_tables(spark, data_dir, "readings"))
