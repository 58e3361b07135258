"""Check temperature sensor calibration against spot checks from a handheld reference thermometer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, lit, regr_slope, struct

from sensorloom.functions.text import finite_or_null
from sensorloom.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    tumbling_window_start,
)
from sensorloom.operators.frames import filter_not_null, with_defaults
from sensorloom.plans.analytics.values import aggregate_hourly_means
from sensorloom.schemas import GUID, READING_STATUS, READINGS

# Allows for thermometer error (a few tenths of a degree) and temperature changes within the hour.
TOLERANCE_CELSIUS = 1.5


def convert_annex_to_store_tables(annex_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert annex rows to the ``readings`` and ``reading_status`` schemas that reports expect.

    The annex has no message IDs, so rows with the same sensor and timestamp count as one message.
    """
    message_id = concat_ws(" ", "sensor_id", col("message_date").cast("string"))
    keyed_df = annex_df.withColumns(
        {"reading_id": col("annex_row_id"), GUID: message_id}
    )
    null_defaults = dict.fromkeys([*READINGS.names, *READING_STATUS.names], lit(None))
    readings, status = (
        with_defaults(keyed_df, null_defaults).select(
            *(col(f.name).cast(f.dataType) for f in schema)
        )
        for schema in (READINGS, READING_STATUS)
    )
    return readings, status


def compute_spot_check_offsets(
    readings: DataFrame, plot_labels: DataFrame, checks: DataFrame
) -> DataFrame:
    """Compute the ``offset`` of the sensor's hourly mean from each valid spot check in that hour.

    Checks are deduplicated. Those with no sensor readings in the same clock hour are dropped.
    """
    reference_df = checks.select(
        "sensor_id", "checked_at", finite_or_null("reference_celsius").alias("actual")
    )
    valid_checks_df = filter_not_null(reference_df, "sensor_id", "actual").distinct()
    hourly_df = aggregate_hourly_means(readings, plot_labels, ["Celsius"])
    return (
        valid_checks_df.withColumn("hour_start", tumbling_window_start("checked_at"))
        .join(hourly_df, ["sensor_id", "hour_start"])
        .select(
            "sensor_id",
            "checked_at",
            (col("mean_value") - col("actual")).alias("offset"),
        )
    )


def calibration_report(
    readings: DataFrame,
    annex_readings: DataFrame,
    plot_labels: DataFrame,
    checks: DataFrame,
    tolerance: float = TOLERANCE_CELSIUS,
) -> DataFrame:
    """Report each checked sensor's mean and latest offset, drift, and need for calibration."""
    all_readings_df = readings.select(*READINGS.names).union(
        convert_annex_to_store_tables(annex_readings)[0]
    )
    epoch_days = epoch_seconds("checked_at") / SECONDS_PER_DAY
    latest_check = F.max(struct("checked_at", "offset"))
    offsets_df = compute_spot_check_offsets(all_readings_df, plot_labels, checks)
    return offsets_df.groupBy("sensor_id").agg(
        count("*").alias("checks"),
        avg("offset").alias("mean_offset"),
        regr_slope("offset", epoch_days).alias("drift_per_day"),
        latest_check["checked_at"].alias("last_checked"),
        latest_check["offset"].alias("last_offset"),
        (F.abs(latest_check["offset"]) > tolerance).alias("needs_calibration"),
    )
