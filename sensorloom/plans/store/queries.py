"""Store jobs that run on a directory of input tables. Jobs that write use a fresh copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sensorloom.operators.frames import union_all
from sensorloom.operators.joins import lookup_join
from sensorloom.plans.store import (
    cascade,
    deploy,
    duplicates,
    flat,
    integrity,
    status,
    twins,
    vendor_ids,
)
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.sinks.star import (
    COMBINED_STATUS_TABLE_NAME,
    LOAD_DETAILS,
    NAMED_DIMENSIONS,
    StarStore,
)
from sensorloom.sources.tables import read_stored_tables, read_table, read_tables

PREVIEW_ROWS = 1000
RETIRED_APPLICATION = 206
APPLICATION_ID_MAPPING = {202: 9202}


def readings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all denormalised readings to CSV, newest first, and read the files back."""
    output = flat.export_readings(
        _read_denormalised_readings(spark, data_dir), new_scratch_path(spark, "export")
    )
    return output.read("readings")


def readings_newest_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 readings as a preview of the store."""
    return flat.get_latest_readings(
        _read_denormalised_readings(spark, data_dir), PREVIEW_ROWS
    )


def readings_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate readings, each with the id of the reading that would be retained."""
    return duplicates.duplicate_report(read_table(spark, data_dir, "readings"))


def readings_delete_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicates and return the remaining readings with their status row counts."""
    store = _create_working_copy(spark, data_dir)
    duplicates.delete_duplicates(store)
    readings = store.read("readings").drop(*LOAD_DETAILS.names)
    return status.with_status_row_count(
        readings, store.read(COMBINED_STATUS_TABLE_NAME)
    )


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referential integrity violations, duplicate status rows, and duplicate or null names."""
    return integrity.check_integrity(read_stored_tables(spark, data_dir))


def store_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete an application and the empty plot label; report deletions per stored table."""
    deleted = cascade.delete_parents(
        _create_working_copy(spark, data_dir),
        application_ids=[RETIRED_APPLICATION],
        plot_labels=[""],
    )
    return deleted.where(col("table_name") != "applications")


def store_cascade_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap an application id and return the updated sensors table."""
    store = _create_working_copy(spark, data_dir)
    cascade.remap_ids(store, "applications", APPLICATION_ID_MAPPING)
    return store.read("sensors")


def store_merge_twin_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate dimension rows and return each reading's ids with a ``changed`` flag."""
    store = _create_working_copy(spark, data_dir)
    id_columns = [dimension.id_column for dimension in NAMED_DIMENSIONS]
    updated_readings = twins.merge_duplicate_dimension_rows(store).withColumn(
        "changed", lit(True)
    )
    readings = store.read("readings").select("reading_id", *id_columns)
    return lookup_join(readings, updated_readings, ["reading_id"]).fillna(
        {"changed": False}
    )


def store_deploy_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, truncate and drop a new store, counting its rows after each phase."""
    store = StarStore(spark, new_scratch_path(spark, "store"), deploy.ORPHAN_TABLES)
    phases = {
        "created": lambda: deploy.create_tables(store),
        "loaded": lambda: deploy.load_tables(
            store, read_stored_tables(spark, data_dir)
        ),
        "emptied": lambda: deploy.empty_tables(store),
        "dropped": lambda: deploy.drop_tables(store),
    }
    counts = []
    for phase, run_phase in phases.items():
        run_phase()
        counts.append(
            deploy.count_table_rows(store).select(lit(phase).alias("phase"), "*")
        )
    return union_all(counts)


def store_vendor_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill vendor sensor ids for the readings in a copy of the store, and read them back."""
    store = vendor_ids.open_for_recovery(spark, new_scratch_path(spark, "store"))
    store.start_from(data_dir, joint_status=True)
    sources = read_tables(spark, data_dir, "legacy_messages", "webhook_posts")
    vendor_ids.recover_vendor_ids(store, *sources)
    return vendor_ids.get_vendor_ids(store)


def status_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the status rows to one per message, and read the written table back."""
    tables = read_tables(spark, data_dir, "readings", "reading_status")
    return status.compact_status(*tables, new_scratch_path(spark, "status")).read(
        "message_status"
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> StarStore:
    store = StarStore(spark, new_scratch_path(spark, "store"))
    store.start_from(data_dir, joint_status=True)
    return store


def _read_denormalised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "readings", "sensors", "data_types", "plot_labels"
    )
    return flat.denormalise_readings(*tables)
