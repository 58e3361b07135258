"""Commands that write reports and models."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from sensorloom.cli.options import (
    DAY_RANGE_OPTIONS,
    INPUT_OPTIONS,
    LOAD_NAME_OPTION,
    STATION_OPTION,
    TARGET_OPTION,
    CommandGroup,
    day,
    parse_day_range,
    inputs,
    option,
)
from sensorloom.functions.times import timestamp_literal
from sensorloom.operators import packed
from sensorloom.plans.access import allowlist
from sensorloom.plans.analytics import (
    activity,
    health,
    outdoors,
    quantities,
    rooms,
    summaries,
)
from sensorloom.plans.history import coverage, merge, reconcile
from sensorloom.plans.legacy import audits, identity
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
from sensorloom.plans.store import duplicates, status
from sensorloom.plans.weather import daily, hourly
from sensorloom.plans.webhook import gateways
from sensorloom.sinks.table_set import Load, TableSet, write_table
from sensorloom.sources import history

commands = CommandGroup()

_LABELLED_INPUTS = ("readings", "plot_labels")
_STATUS_INPUTS = ("readings", "reading_status")
_WEATHER_INPUTS = (*_LABELLED_INPUTS, "weather_polls")
_LOGON_INPUTS = ("logon_events", "ip_allowlist")

# Report name -> (builder function, *input table names).
REPORTS = {
    "gateway_status_log": (gateways.status_log, "webhook_posts"),
    "delivery_lag_daily": (gateways.delivery_lags, "webhook_posts"),
    "split_measurands": (packed.split_rows, "legacy_messages"),
    "legacy_validation": (audits.row_problems, "legacy_messages"),
    "repair_order_conflicts": (audits.order_conflicts, "legacy_messages"),
    "packed_length_audit": (audits.length_audit, "legacy_messages"),
    "truncation_audit": (audits.truncation_losses, "legacy_messages"),
    "sensor_name_history": (identity.name_periods, "legacy_messages"),
    "sensor_identity_groups": (identity.identity_groups, "legacy_messages"),
    "history_overlay": (merge.overlay_pulls, "history_pages"),
    "history_day_coverage": (coverage.day_coverage, "history_pages"),
    "gateway_coverage_zones": (coverage.coverage_zones, "history_pages"),
    "radio_link_quality": (coverage.radio_links, "history_pages"),
    "vendor_sensor_list": (history.sensor_list, "device_lists"),
    "vendor_gateway_list": (history.gateway_list, "device_lists"),
    "sensor_registry_audit": (coverage.registry_audit, "device_lists", "history_pages"),
    "webhook_history_reconcile": (
        reconcile.reconcile,
        "webhook_posts",
        "history_pages",
    ),
    "readings_duplicate_report": (duplicates.duplicate_report, "readings"),
    "weather_day_coverage": (daily.request_coverage, "weather_polls"),
    "weather_daily_summary": (daily.daily_summary, "weather_polls"),
    "weather_gap_fill": (hourly.gap_filled_hours, "weather_polls"),
    "logon_allowlist_check": (allowlist.classify_logons, *_LOGON_INPUTS),
    "approx_top_blocked_addresses": (allowlist.heavy_blocked_addresses, *_LOGON_INPUTS),
    "readings_daily_rollup": (
        summaries.daily_rollup,
        "readings",
        "sensors",
        "plot_labels",
    ),
    "approx_value_quantiles": (summaries.daily_quantiles, *_LABELLED_INPUTS),
    "humidity_excursions": (rooms.excursions, *_LABELLED_INPUTS),
    "humidity_rolling_range": (rooms.rolling_humidity, *_LABELLED_INPUTS),
    "light_exposure_daily": (rooms.light_exposure, *_LABELLED_INPUTS),
    "co2_exposure_daily": (rooms.co2_exposure, *_LABELLED_INPUTS),
    "motion_sessions": (rooms.use_sessions, *_LABELLED_INPUTS),
    "sensor_health_daily": (health.daily_health, *_STATUS_INPUTS),
    "sensor_outages": (health.outages, "readings"),
    "stuck_value_runs": (health.stuck_runs, *_LABELLED_INPUTS),
    "reading_outliers": (health.outliers, *_LABELLED_INPUTS),
    "battery_life_forecast": (battery.battery_forecasts, *_STATUS_INPUTS),
    "sensor_clock_faults": (clocks.clock_faults, "readings"),
    "sensor_calibration_check": (
        calibration.calibration_report,
        "readings",
        "annex_readings",
        "plot_labels",
        "spot_checks",
    ),
}

# These reports also take the site's weather station.
SITE_REPORTS = {
    "indoor_outdoor_hourly": (outdoors.hourly_beside_weather, *_WEATHER_INPUTS),
    "indoor_outdoor_lag": (outdoors.lagged_correlations, *_WEATHER_INPUTS),
    "condensation_risk_daily": (outdoors.condensation_risk, *_WEATHER_INPUTS),
    "readings_weather_asof": (
        outdoors.with_latest_temperature,
        "readings",
        "weather_polls",
    ),
    "sensor_fault_scores": (
        faults.fault_scores,
        *_STATUS_INPUTS,
        "plot_labels",
        "weather_polls",
    ),
    "sensor_gap_imputation": (
        imputation.outage_estimates,
        "readings",
        "sensors",
        "plot_labels",
        "weather_polls",
    ),
}

_FORMAT_OPTION = option(
    "--format", choices=["parquet", "csv", "json"], default="parquet"
)


@commands.add(
    option(
        "name",
        choices=[*REPORTS, *SITE_REPORTS],
        metavar="NAME",
        help="one of %(choices)s",
    ),
    INPUT_OPTIONS,
    TARGET_OPTION,
    STATION_OPTION,
    _FORMAT_OPTION,
)
def report(spark: SparkSession, args: Namespace) -> TableSet:
    """Write the selected report, overwriting any previous version."""
    build_report, *table_names = (REPORTS | SITE_REPORTS)[args.name]
    site_kwargs = {"station": args.station} if args.name in SITE_REPORTS else {}
    df = build_report(*inputs(spark, args, *table_names), **site_kwargs)
    return write_table(df, args.target, args.name, args.format)


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    _FORMAT_OPTION,
    option("--period-minutes", type=int, default=60),
)
def resample_readings(spark: SparkSession, args: Namespace) -> TableSet:
    """Resample every series to period means on a gap-free time grid."""
    resampled = summaries.resample_readings(
        *inputs(spark, args, *_LABELLED_INPUTS), args.period_minutes
    )
    return write_table(resampled, args.target, "resampled", args.format)


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def quantity_tables(spark: SparkSession, args: Namespace) -> TableSet:
    """Write a typed table for each physical quantity."""
    return quantities.write_quantity_tables(
        *inputs(spark, args, *_LABELLED_INPUTS), args.target
    )


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def compact_status(spark: SparkSession, args: Namespace) -> TableSet:
    """Write one status row per message."""
    return status.compact_status(*inputs(spark, args, *_STATUS_INPUTS), args.target)


@commands.add(INPUT_OPTIONS, TARGET_OPTION, LOAD_NAME_OPTION)
def sketch_days(spark: SparkSession, args: Namespace) -> TableSet:
    """Idempotently add a batch of readings to daily sketches of distinct messages and sensors."""
    tables = inputs(spark, args, "readings", "sensors")
    return activity.store_daily_sketches(*tables, args.target, Load(args.load))


@commands.add(
    option("--sketches", required=True, help="target of sketch-days"),
    TARGET_OPTION,
    _FORMAT_OPTION,
    DAY_RANGE_OPTIONS,
)
def count_distinct(spark: SparkSession, args: Namespace) -> TableSet:
    """Estimate distinct messages and sensors per network over a date range from stored sketches."""
    sketches = TableSet(spark, args.sketches, activity.SKETCH_TABLES).read(
        activity.SKETCHES
    )
    estimates = activity.estimate_distinct_counts(sketches, parse_day_range(args))
    return write_table(estimates, args.target, "distinct_counts", args.format)


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    STATION_OPTION,
    _FORMAT_OPTION,
    day("--test-from", "first day held out"),
)
def fit_temperature(spark: SparkSession, args: Namespace) -> TableSet:
    """Fit a model of each room's temperature using weather features."""
    tables = inputs(spark, args, *_WEATHER_INPUTS)
    fit_results = temperature.temperature_fits(*tables, args.test_from, args.station)
    return write_table(fit_results, args.target, "temperature_fits", args.format)


@commands.add(
    INPUT_OPTIONS,
    option("--model", required=True, help="new folder for the model"),
    day("--until-day", "first day not learned from"),
)
def train_humidity(spark: SparkSession, args: Namespace) -> None:
    """Train and save the model that forecasts humidity one hour ahead."""
    features = humidity.build_forecast_features(*inputs(spark, args, *_LABELLED_INPUTS))
    humidity.train_forecaster(features, args.until_day, args.model)


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    _FORMAT_OPTION,
    option("--model", required=True, help="folder of a saved model"),
    day("--from-day", "first day to forecast"),
)
def forecast_humidity(spark: SparkSession, args: Namespace) -> TableSet:
    """Forecast each room's humidity one hour ahead of every hour that has readings."""
    features = humidity.build_forecast_features(*inputs(spark, args, *_LABELLED_INPUTS))
    scoring_features = features.where(
        col("hour_start") >= timestamp_literal(args.from_day)
    )
    return write_table(
        humidity.forecast(scoring_features, args.model),
        args.target,
        "forecasts",
        args.format,
    )


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    _FORMAT_OPTION,
    option("--clusters", type=int, default=4),
)
def cluster_rooms(spark: SparkSession, args: Namespace) -> TableSet:
    """Cluster rooms by daily temperature profile, and write the assignments and centroids."""
    daily_profiles = profiles.build_daily_profiles(
        *inputs(spark, args, *_LABELLED_INPUTS)
    )
    assignments = profiles.cluster_profiles(daily_profiles, args.target, args.clusters)
    return write_table(assignments, args.target, "cluster_members", args.format)
