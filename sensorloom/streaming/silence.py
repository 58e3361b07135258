"""Alerts for gateways that have stopped posting.

The current time is taken to be the latest ``received_at`` across all gateways. Posts must be
processed in the order in which the webhook received them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead

from sensorloom.functions.times import minutes_interval, tumbling_window_start
from sensorloom.operators.frames import filter_not_null, union_all
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import STRING, TIMESTAMP, struct
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sources.webhook import gateway_messages, parse_posts

SILENCE_THRESHOLD_MINUTES = 180

_LAST_SEEN_SCHEMA = struct(gateway_id=STRING, last_seen=TIMESTAMP)
SILENCE_TABLES = {
    "last_signs": Table(_LAST_SEEN_SCHEMA),
    "open_alerts": Table(_LAST_SEEN_SCHEMA),
    "closed_alerts": Table(struct(_LAST_SEEN_SCHEMA, resumed_at=TIMESTAMP)),
}


def update_alerts(
    tables: TableSet,
    posts: DataFrame,
    load: Load,
    silence_minutes: int = SILENCE_THRESHOLD_MINUTES,
) -> None:
    """Close alerts for gateways that resumed posting and open alerts for those now overdue."""
    previous_last_seen = tables.read("last_signs")
    gateway_window = Window.partitionBy("gateway_id").orderBy(
        col("first_seen").asc_nulls_first()
    )
    gaps = union_all(
        [previous_last_seen, _get_activity_intervals(posts, silence_minutes)]
    ).select(
        "gateway_id",
        F.max("last_seen").over(gateway_window).alias("last_seen"),
        lead("first_seen").over(gateway_window).alias("resumed_at"),
    )
    deadline = col("last_seen") + minutes_interval(silence_minutes)
    is_ongoing = isnull("resumed_at")
    with staged(
        gaps.where(is_ongoing | (col("resumed_at") > deadline))
    ) as alert_candidates:
        current_last_seen = alert_candidates.where(is_ongoing)
        now = current_last_seen.select(F.max("last_seen")).scalar()
        tables.commit(
            append={"closed_alerts": alert_candidates.where(~is_ongoing)},
            replace={
                "last_signs": current_last_seen,
                "open_alerts": current_last_seen.where(deadline < now),
            },
            load=load,
        )


def read_alerts(tables: TableSet) -> DataFrame:
    """Return all alerts. Open alerts have a null ``resumed_at``."""
    return union_all([tables.read("closed_alerts"), tables.read("open_alerts")])


def _get_activity_intervals(posts: DataFrame, silence_minutes: int) -> DataFrame:
    """Return each gateway's first and last post time per tumbling window.

    Windows are ``silence_minutes`` long, so no gap within one can exceed the alert threshold.
    """
    heartbeats = filter_not_null(
        gateway_messages(parse_posts(posts, ["network_id"])), "gateway_id"
    )
    return (
        heartbeats.withColumn(
            "period", tumbling_window_start("received_at", silence_minutes)
        )
        .groupBy("gateway_id", "period")
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
