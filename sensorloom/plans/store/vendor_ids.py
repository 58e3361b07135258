"""Backfill the vendor sensor id for readings that were stored without it.

The store identifies sensors only by name, so its older readings cannot be joined with vendor
data. The legacy flat table and the webhook posts still record which device sent each message, and
which device had a given name at a given time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lower, when

from sensorloom.functions.text import first_true_condition, normalize_name
from sensorloom.operators.frames import filter_not_null
from sensorloom.operators.joins import lookup_join
from sensorloom.operators.time_joins import join_as_of_by_key
from sensorloom.runtime.scratch import staged
from sensorloom.schemas import GUID, string_struct
from sensorloom.sinks.star import StarStore
from sensorloom.sinks.table_set import Table
from sensorloom.sources.webhook import parse_posts, sensor_messages, cast_message_fields

VENDOR_ID = "vendor_sensor_id"
RECOVERED = "recovered_vendor_ids"

_TIME = "message_date"
_OBSERVATION_COLUMNS = (VENDOR_ID, GUID, "sensor_name", _TIME)


def open_for_recovery(spark: SparkSession, target: str) -> StarStore:
    """Open a store with the audit table that records how each id was recovered."""
    return StarStore(
        spark, target, {RECOVERED: Table(string_struct("reading_id", "matched_by"))}
    )


def recover_vendor_ids(store: StarStore, legacy: DataFrame, posts: DataFrame) -> None:
    """Backfill missing vendor ids in one commit; nothing is written if there are no matches.

    Match on the message GUID first, then fall back to the device that most recently had the
    sensor's name as of the reading time. Ties are broken by the lowest id.
    """
    messages = cast_message_fields(
        sensor_messages(parse_posts(posts, _OBSERVATION_COLUMNS))
    )
    combined = legacy.select(*_OBSERVATION_COLUMNS).unionByName(
        messages.select(*_OBSERVATION_COLUMNS)
    )
    with (
        staged(filter_not_null(combined, VENDOR_ID, _TIME)) as observations,
        staged(_match_vendor_ids(store, observations)) as readings,
    ):
        recovered = filter_not_null(readings, "matched_by")
        if not recovered.isEmpty():
            store.commit(replace={"readings": readings}, append={RECOVERED: recovered})


def get_vendor_ids(store: StarStore) -> DataFrame:
    """Return each reading's vendor id and its ``matched_by`` source: guid, name, load or none."""
    default_source = when(isnull(VENDOR_ID), "none").otherwise("load")
    readings = store.read("readings").join(store.read(RECOVERED), "reading_id", "left")
    matched_by = coalesce("matched_by", default_source).alias("matched_by")
    return readings.select("reading_id", "sensor_id", VENDOR_ID, matched_by)


def _match_vendor_ids(store: StarStore, observations: DataFrame) -> DataFrame:
    name_key = normalize_name("sensor_name").alias("name")
    guid_key = lower(GUID).alias("message")
    ids_by_guid = (
        filter_not_null(observations, GUID)
        .groupBy(guid_key)
        .agg(F.min(VENDOR_ID).alias("sender"))
    )
    name_history = observations.select(
        name_key, _TIME, col(VENDOR_ID).alias("bearer")
    ).where("name != ''")

    sensor_names = store.read("sensors").select("sensor_id", name_key)
    readings = (
        store.read("readings")
        .select("*", guid_key)
        .join(sensor_names, "sensor_id", "left")
    )
    with_name_match = join_as_of_by_key(
        readings, name_history, ["name"], _TIME, "bearer"
    )
    match_conditions = {"guid": isnotnull("sender"), "name": isnotnull("bearer")}
    return lookup_join(with_name_match, ids_by_guid, ["message"]).withColumns(
        {
            VENDOR_ID: coalesce(VENDOR_ID, "sender", "bearer"),
            "matched_by": when(
                isnull(VENDOR_ID), first_true_condition(match_conditions)
            ),
        }
    )
