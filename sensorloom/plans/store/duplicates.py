"""Find and delete duplicate readings that retried posts stored under new reading ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from sensorloom.operators.dedupe import first_per_key
from sensorloom.operators.joins import broadcast_if_small, lookup_join
from sensorloom.operators.ordered import assign_balanced_blocks, with_row_numbers
from sensorloom.runtime.scratch import checkpoint, staged
from sensorloom.sinks.star import READING_CONTENT_COLUMNS, READING_KEY, StarStore


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Return readings that duplicate one with a lower id, with ``kept_id`` and a ``copies`` count.

    Only readings with a repeated content hash are candidates. As long as those hashes can be
    broadcast, only the hashes of the other readings are shuffled. Candidates are then compared
    exactly using an aggregation, so no task has to hold every duplicate of a reading.
    """
    hashed = readings.withColumn("_hash", xxhash64(*READING_CONTENT_COLUMNS))
    repeated_hashes = (
        hashed.groupBy("_hash").count().where(col("count") > 1).select("_hash")
    )
    candidates = checkpoint(
        lookup_join(hashed, repeated_hashes, ["_hash"], "left_semi").drop("_hash")
    )
    groups = candidates.groupBy(*READING_CONTENT_COLUMNS).agg(
        F.min("reading_id").alias("kept_id"), count("*").alias("copies")
    )
    joined = lookup_join(
        candidates, groups, READING_CONTENT_COLUMNS, "inner", null_safe=True
    )
    return joined.where(col("reading_id") != col("kept_id"))


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Return duplicates numbered by id within each group, counting the retained reading as 1."""
    detail_columns = ["copies", "data_message_guid", "sensor_id", "message_date"]
    duplicates = checkpoint(
        find_duplicates(readings).select("reading_id", "kept_id", *detail_columns)
    )
    blocked = assign_balanced_blocks(duplicates, ["kept_id"], ["reading_id"])
    return with_row_numbers(blocked, ["kept_id"], ["reading_id"], "surplus_no").select(
        "reading_id",
        "kept_id",
        (col("surplus_no") + 1).alias("copy_no"),
        *detail_columns,
    )


def delete_duplicates(store: StarStore) -> None:
    """Delete any duplicate readings and their status rows in one commit.

    Deduplication uses a single aggregation, so full rows are shuffled only once regardless of the
    number of duplicates.
    """
    readings = store.read("readings")
    join_keys = list(READING_KEY)
    with (
        staged(
            first_per_key(readings, READING_CONTENT_COLUMNS, ["reading_id"])
        ) as deduplicated,
        staged(
            readings.select(*join_keys).join(deduplicated, join_keys, "left_anti")
        ) as duplicate_keys,
    ):
        if duplicate_keys.isEmpty():
            return
        keys_to_delete = broadcast_if_small(duplicate_keys)
        status_tables = {
            name: store.read(name).join(keys_to_delete, join_keys, "left_anti")
            for name in store.status_tables
        }
        store.commit(replace={"readings": deduplicated, **status_tables})
