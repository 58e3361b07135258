"""Aggregates and model features that several reports share."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    covar_pop,
    hour,
    least,
    sin,
    stddev_pop,
    try_divide,
    when,
)

from sensorloom.functions import ColumnOrName


def correlation(x: ColumnOrName, y: ColumnOrName, min_range: float) -> Column:
    """Return the Pearson correlation aggregate, or null if either range is below ``min_range``.

    Spark's ``corr`` fails on a constant column and returns rounding noise on a near-constant one.
    """
    smallest_range = least(*(F.max(column) - F.min(column) for column in (x, y)))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        smallest_range >= min_range, try_divide(covar_pop(x, y), stddev_product)
    )


def cyclical_hour_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Encode the hour of day as sine and cosine features, so 23:00 is adjacent to midnight."""
    angle = hour(timestamp) * (math.tau / 24)
    return {"cycle_sine": sin(angle), "cycle_cosine": cos(angle)}


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
