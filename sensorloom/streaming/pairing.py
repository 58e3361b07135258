"""Stream-stream interval join of indoor and outdoor temperatures.

Either side may arrive arbitrarily late, so both are persisted. They are kept in tables partitioned
by day rather than in a state store, and each batch reads only the days within its join window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, sequence

from sensorloom.functions.times import day_of, minutes_interval
from sensorloom.operators.frames import filter_not_null, union_all
from sensorloom.operators.time_joins import join_within
from sensorloom.plans.analytics.values import parse_numeric_values
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import DATE, DOUBLE, STRING, TIMESTAMP, struct
from sensorloom.settings import SITE_STATION
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sources.weather import get_station_polls

JOIN_TOLERANCE_MINUTES = 15

_INDOOR_SCHEMA = struct(
    reading_id=STRING,
    sensor_id=STRING,
    message_date=TIMESTAMP,
    indoor_temperature=DOUBLE,
)
_OUTDOOR_SCHEMA = struct(poll_time=TIMESTAMP, outdoor_temperature=DOUBLE)

PAIRS_TABLE_NAME = "pairs"
PAIRING_TABLES = {
    PAIRS_TABLE_NAME: Table(struct(_INDOOR_SCHEMA, _OUTDOOR_SCHEMA)),
    "indoor": Table(struct(_INDOOR_SCHEMA, day=DATE), day_column="day"),
    "outdoor": Table(struct(_OUTDOOR_SCHEMA, day=DATE), day_column="day"),
}


def union_temperature_streams(
    readings: DataFrame,
    polls: DataFrame,
    plot_labels: DataFrame,
    station: str = SITE_STATION,
) -> DataFrame:
    """Union the indoor and outdoor streams so that they advance together.

    Each row has nulls in the other stream's columns.
    """
    indoor = parse_numeric_values(readings, plot_labels, ["Celsius"]).select(
        "reading_id",
        "sensor_id",
        "message_date",
        col("value").alias("indoor_temperature"),
    )
    outdoor = get_station_polls(polls, station, ["temperature"]).select(
        "poll_time", col("value").alias("outdoor_temperature")
    )
    day = day_of(coalesce("message_date", "poll_time"))
    return union_all([indoor, outdoor]).withColumn("day", day)


def append_pairs(
    tables: TableSet,
    batch: DataFrame,
    load: Load,
    reach_minutes: int = JOIN_TOLERANCE_MINUTES,
) -> None:
    """Append all pairs with at least one side in a batch of :func:`union_temperature_streams`."""

    def get_days_in_join_window(df: DataFrame, time_column: str) -> set[date]:
        bounds = (
            day_of(col(time_column) + minutes_interval(offset))
            for offset in (-reach_minutes, reach_minutes)
        )
        return {
            day for (day,) in df.select(explode(sequence(*bounds))).distinct().collect()
        }

    def join_temperatures(indoor: DataFrame, outdoor: DataFrame) -> DataFrame:
        join_inputs = indoor.select(*_INDOOR_SCHEMA.names), outdoor.select(
            *_OUTDOOR_SCHEMA.names
        )
        return join_within(*join_inputs, "message_date", "poll_time", reach_minutes)

    with staged(batch) as staged_batch:
        new_indoor = filter_not_null(staged_batch, "message_date")
        new_outdoor = filter_not_null(staged_batch, "poll_time")
        stored_indoor = tables.read(
            "indoor", days=get_days_in_join_window(new_outdoor, "poll_time")
        )
        stored_outdoor = tables.read(
            "outdoor", days=get_days_in_join_window(new_indoor, "message_date")
        )
        new_pairs = union_all(
            [
                join_temperatures(new_indoor, union_all([stored_outdoor, new_outdoor])),
                join_temperatures(stored_indoor, new_outdoor),
            ]
        )
        tables.commit(
            append={
                PAIRS_TABLE_NAME: new_pairs,
                "indoor": new_indoor,
                "outdoor": new_outdoor,
            },
            load=load,
        )
