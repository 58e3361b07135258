"""Gateway status and delivery lag reports derived from webhook posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lower, when

from sensorloom.functions.text import strict_flag, whole_number
from sensorloom.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    message_time,
    seconds_between,
)
from sensorloom.operators.dedupe import first_per_key
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import join_null_safe
from sensorloom.operators.medians import WEIGHT, medians, value_counts
from sensorloom.schemas import GUID
from sensorloom.sources.webhook import (
    ARRIVAL_ORDER,
    gateway_messages,
    parse_posts,
    sensor_messages,
    cast_message_fields,
)

_ID_COLUMNS = ("gateway_id", "account_id", "network_id")
_INT_COLUMNS = (
    "message_type",
    "power",
    "battery_level",
    "announced_count",
    "signal_strength",
)


def status_log(posts: DataFrame) -> DataFrame:
    """Return each usable post's typed gateway message, and check its reported message count."""
    typed = gateway_messages(parse_posts(posts, ["network_id"])).withColumns(
        {
            **{name: whole_number(name, "bigint") for name in _ID_COLUMNS},
            **{name: whole_number(name) for name in _INT_COLUMNS},
            "gateway_date": message_time("gateway_date"),
            "pending_change": strict_flag("pending_change"),
        }
    )
    count_matches = col("message_count") == col("announced_count")
    return typed.withColumn("count_matches", count_matches).drop("received_at")


def delivery_lags(posts: DataFrame, late_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Summarise the first-delivery lag of messages, in seconds, per gateway and day received."""
    keys = ["gateway_id", "received_day"]
    lag_counts = value_counts(_get_first_deliveries(posts), [*keys, "lag"])
    lag, weight = col("lag"), col(WEIGHT)
    totals = lag_counts.groupBy(*keys).agg(
        F.sum(weight).alias("messages"),
        F.sum(when(lag > late_seconds, weight).otherwise(0)).alias("late_messages"),
        F.sum(when(lag < 0, weight).otherwise(0)).alias("future_messages"),
        F.max(lag).alias("max_lag"),
    )
    return join_null_safe(totals, medians(lag_counts, keys, "lag"), keys).select(
        *keys,
        "messages",
        "late_messages",
        "future_messages",
        col("median").alias("median_lag"),
        "max_lag",
    )


def _get_first_deliveries(posts: DataFrame) -> DataFrame:
    parsed = parse_posts(posts, [GUID, "message_date"])
    messages = sensor_messages(
        parsed, col("gatewayMessage.gatewayID").alias("gateway_id")
    )
    valid_messages = filter_not_null(
        cast_message_fields(messages), GUID, "message_date"
    )
    normalized = valid_messages.withColumn(GUID, lower(GUID))
    return first_per_key(normalized, [GUID], ARRIVAL_ORDER).select(
        "gateway_id",
        day_of("received_at").alias("received_day"),
        floor(seconds_between("message_date", "received_at"))
        .cast("bigint")
        .alias("lag"),
    )
