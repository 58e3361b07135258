"""Convert stored readings to numeric time series, one per sensor and label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from sensorloom.functions.text import DECIMAL_PATTERN, matches
from sensorloom.operators.resample import aggregate_period_means
from sensorloom.sinks.star import READING_CONTENT_COLUMNS

SERIES_KEYS = ("sensor_id", "plot_label")

# Maximum number of label ids to inline as literals in the query plan.
MAX_INLINED_LABEL_IDS = 32


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Select the readings' content columns and drop duplicates.

    Spark pushes later filters on these columns down below the shuffle.
    """
    return readings.select(*READING_CONTENT_COLUMNS).distinct()


def with_label(
    readings: DataFrame, plot_labels: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Filter readings to ``labels`` (all known labels by default) and add ``plot_label``.

    A small set of label ids is inlined, which enables predicate pushdown and avoids the join.
    """
    if labels is not None:
        plot_labels = plot_labels.where(col("plot_label").isin(list(labels)))
        label_rows = plot_labels.select("plot_label_id", "plot_label").take(
            MAX_INLINED_LABEL_IDS + 1
        )
        if 0 < len(label_rows) <= MAX_INLINED_LABEL_IDS:
            label_id = col("plot_label_id")
            label = coalesce(*(when(label_id == key, text) for key, text in label_rows))
            filtered = readings.where(label_id.isin([key for key, _ in label_rows]))
            return filtered.withColumn("plot_label", label)
    return readings.join(plot_labels, "plot_label_id")


def parse_numeric_values(
    readings: DataFrame, plot_labels: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Return labelled readings with a plain decimal plot value, cast to double as ``value``."""
    labelled = with_label(readings, plot_labels, labels)
    numeric = labelled.where(matches("plot_value", DECIMAL_PATTERN))
    return numeric.withColumn("value", col("plot_value").try_cast("double"))


def get_distinct_values(
    readings: DataFrame, plot_labels: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate the readings, then apply ``parse_numeric_values``."""
    return parse_numeric_values(deduplicate_readings(readings), plot_labels, labels)


def get_series_points(
    readings: DataFrame, plot_labels: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return the maximum ``value`` per series and timestamp, so ordering is deterministic."""
    values = parse_numeric_values(readings, plot_labels, labels)
    return values.groupBy(*SERIES_KEYS, "message_date").agg(
        F.max("value").alias("value")
    )


def aggregate_hourly_means(
    readings: DataFrame, plot_labels: DataFrame, labels: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``value_count`` and ``mean_value`` per series and clock hour after deduplication."""
    values = get_distinct_values(readings, plot_labels, labels)
    return aggregate_period_means(values, SERIES_KEYS, "message_date", "value")
