"""Entry points that run the analytics reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorloom.plans.analytics import (
    activity,
    health,
    outdoors,
    quantities,
    rooms,
    summaries,
)
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.sinks.table_set import Load
from sensorloom.sources.tables import read_table, read_tables

_READING_AND_LABEL_TABLES = ("readings", "plot_labels")


def readings_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to hourly means on a gap-free grid."""
    return summaries.resample_readings(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES)
    )


def readings_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for every measurand per sensor, per network and overall."""
    return summaries.daily_rollup(
        *read_tables(spark, data_dir, "readings", "sensors", "plot_labels")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurand's daily 5th, 50th and 95th percentile over all sensors."""
    return summaries.daily_quantiles(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES)
    )


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct messages and sensors per network."""
    tables = read_tables(spark, data_dir, "readings", "sensors")
    output = activity.store_daily_sketches(
        *tables, new_scratch_path(spark, "sketches"), Load("store")
    )
    return activity.estimate_distinct_counts(output.read(activity.SKETCHES))


def quantity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table per physical quantity, and return the wide table of all quantities."""
    tables = read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES)
    output = quantities.write_quantity_tables(
        *tables, new_scratch_path(spark, "quantities")
    )
    return output.read(quantities.ALL_QUANTITIES)


def humidity_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episodes in which humidity stayed outside 40 to 60 percent."""
    return rooms.excursions(*read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES))


def humidity_rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's minimum, maximum and mean humidity over a rolling 24-hour window."""
    return rooms.rolling_humidity(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES)
    )


def light_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each light sensor's lux-hours per day and as a running total."""
    return rooms.light_exposure(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES)
    )


def co2_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each room's ventilation as daily mean CO2 and hours above the CO2 thresholds."""
    return rooms.co2_exposure(*read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES))


def motion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each motion sensor's detections into occupancy sessions."""
    return rooms.use_sessions(*read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES))


def sensor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise battery, voltage, signal and pending changes per sensor and day."""
    return health.daily_health(
        *read_tables(spark, data_dir, "readings", "reading_status")
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that are far longer than the sensor's median reporting interval."""
    return health.outages(read_table(spark, data_dir, "readings"))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature and humidity sensors that keep reporting the same value."""
    return health.stuck_runs(*read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers relative to their series' median."""
    return health.outliers(*read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES))


def indoor_outdoor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor's hourly temperature and humidity to the site's weather."""
    return outdoors.hourly_beside_weather(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES, "weather_polls")
    )


def condensation_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per room and day whether its coldest surface fell to the dew point."""
    return outdoors.condensation_risk(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES, "weather_polls")
    )


def indoor_outdoor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each room's temperature with outdoor temperature at lags of up to 12 hours."""
    return outdoors.lagged_correlations(
        *read_tables(spark, data_dir, *_READING_AND_LABEL_TABLES, "weather_polls")
    )


def readings_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the latest outdoor temperature as of its timestamp."""
    readings, polls = read_tables(spark, data_dir, "readings", "weather_polls")
    reading_times = readings.select("reading_id", "sensor_id", "message_date")
    return outdoors.with_latest_temperature(reading_times, polls)
