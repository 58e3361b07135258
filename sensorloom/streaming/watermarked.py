"""Watermarked stream transformations with bounded state, for feeds with bounded lateness.

They need no lookups in stored tables and work with any sink. The trade-off is that Spark may drop
rows that are more than ``lateness`` (such as ``"2 days"``) behind the latest event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, timestamp_seconds, unix_millis, window

from sensorloom.functions.times import epoch_seconds, from_epoch_millis
from sensorloom.schemas import GUID
from sensorloom.sources.weather import usable_polls
from sensorloom.streaming.messages import identified_messages


def deduplicate_messages(posts: DataFrame, lateness: str) -> DataFrame:
    """Deduplicate messages by GUID, assuming duplicates are received within ``lateness``.

    The watermark is based on ``received_at``, so sensor clock skew cannot advance it.
    """
    messages = identified_messages(posts).withColumn(
        "_event_time", _to_zoned_timestamp("received_at")
    )
    deduped = messages.withWatermark(
        "_event_time", lateness
    ).dropDuplicatesWithinWatermark([GUID])
    return deduped.drop("_event_time")


def aggregate_hourly_weather(polls: DataFrame, lateness: str) -> DataFrame:
    """Compute the poll count and mean value per station, metric and hour.

    Each hourly window is finalized ``lateness`` after it ends.
    """
    return (
        usable_polls(polls)
        .withColumn("_event_time", _to_zoned_timestamp("poll_time"))
        .withWatermark("_event_time", lateness)
        .groupBy("device_guid", "metric", window("_event_time", "1 hour"))
        .agg(count("*").alias("poll_count"), avg("value").alias("mean_value"))
        .select(
            "device_guid",
            "metric",
            from_epoch_millis(unix_millis("window.start")).alias("hour_start"),
            "poll_count",
            "mean_value",
        )
    )


def _to_zoned_timestamp(time_column: str) -> Column:
    """Convert a timezone-naive UTC timestamp to the timezone-aware type that watermarks require."""
    return timestamp_seconds(epoch_seconds(time_column))
