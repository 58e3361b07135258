"""Commands that set up, check and maintain a star store."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from sensorloom.cli.options import (
    INPUT_OPTIONS,
    TARGET_OPTION,
    CommandGroup,
    open_existing_store,
    inputs,
    option,
)
from sensorloom.plans.store import (
    cascade,
    deploy,
    duplicates,
    flat,
    integrity,
    twins,
    vendor_ids,
)
from sensorloom.sinks.star import NUMERIC_ID_DIMENSIONS, StarStore
from sensorloom.sinks.table_set import TableSet, write_table
from sensorloom.sources.tables import STORED_TABLES

commands = CommandGroup()

_STORE_OPTION = option("--target", required=True, help="folder of the star store")
_RESET_ACTIONS = {
    "create": deploy.create_tables,
    "empty": deploy.empty_tables,
    "drop": deploy.drop_tables,
}


@commands.add(
    option("action", choices=["create", "load", "empty", "drop"]),
    _STORE_OPTION,
    INPUT_OPTIONS,
)
def deploy_store(spark: SparkSession, args: Namespace) -> None:
    """Create, load, truncate or drop the ten star schema tables, and show their row counts."""
    store = StarStore(spark, args.target, deploy.ORPHAN_TABLES)
    if args.action == "load":
        deploy.load_tables(
            store, dict(zip(STORED_TABLES, inputs(spark, args, *STORED_TABLES)))
        )
    else:
        _RESET_ACTIONS[args.action](store)
    deploy.count_table_rows(store).orderBy("table_name").show()


@commands.add(
    option("--data", required=True, help="folder of the stored input tables"),
    _STORE_OPTION,
)
def copy_store(spark: SparkSession, args: Namespace) -> TableSet:
    """Create a store as a writable shallow clone of stored tables, leaving their files in place."""
    store = StarStore(spark, args.target)
    store.start_from(args.data)
    return store


@commands.add(
    option("--store", required=True, help="folder of the star store"), TARGET_OPTION
)
def check_store(spark: SparkSession, args: Namespace) -> TableSet:
    """Validate a store's keys, and write a table of its other integrity violations."""
    store = open_existing_store(spark, args.store)
    tables = {name: store.read(name) for name in store.star_tables}
    return write_table(integrity.check_integrity(tables), args.target, "violations")


@commands.add(_STORE_OPTION)
def delete_duplicates(spark: SparkSession, args: Namespace) -> TableSet:
    """Delete duplicate readings and their status rows."""
    store = open_existing_store(spark, args.target)
    duplicates.delete_duplicates(store)
    return store


@commands.add(_STORE_OPTION)
def merge_twins(spark: SparkSession, args: Namespace) -> TableSet:
    """Merge sensors, types and labels whose names differ only in case or surrounding spaces."""
    store = open_existing_store(spark, args.target)
    twins.merge_duplicate_dimension_rows(store)
    return store


@commands.add(
    _STORE_OPTION,
    option("--application-ids", type=int, nargs="+", default=()),
    option("--network-ids", type=int, nargs="+", default=()),
    option("--sensor-ids", nargs="+", default=()),
    option("--data-types", nargs="+", default=()),
    option("--plot-labels", nargs="+", default=()),
)
def cascade_delete(spark: SparkSession, args: Namespace) -> None:
    """Delete dimension rows and all dependent rows, and show the deleted row count per table."""
    deleted_counts = cascade.delete_parents(
        open_existing_store(spark, args.target),
        application_ids=args.application_ids,
        network_ids=args.network_ids,
        sensor_ids=args.sensor_ids,
        data_types=args.data_types,
        plot_labels=args.plot_labels,
    )
    deleted_counts.groupBy("table_name").sum("deleted_rows").orderBy(
        "table_name"
    ).show()


@commands.add(
    option("dimension", choices=cascade.DIMENSIONS),
    option("old_id"),
    option("new_id"),
    _STORE_OPTION,
)
def renumber(spark: SparkSession, args: Namespace) -> TableSet:
    """Change a dimension row's id and cascade the update to its sensors or readings."""
    store = open_existing_store(spark, args.target)
    id_type = int if args.dimension in NUMERIC_ID_DIMENSIONS else str
    cascade.remap_ids(
        store, args.dimension, {id_type(args.old_id): id_type(args.new_id)}
    )
    return store


@commands.add(INPUT_OPTIONS, _STORE_OPTION)
def recover_vendor_ids(spark: SparkSession, args: Namespace) -> TableSet:
    """Backfill vendor sensor ids on stored readings from the legacy table and webhook posts."""
    store = vendor_ids.open_for_recovery(
        spark, open_existing_store(spark, args.target).root
    )
    vendor_ids.recover_vendor_ids(
        store, *inputs(spark, args, "legacy_messages", "webhook_posts")
    )
    return store


@commands.add(_STORE_OPTION)
def compact_store(spark: SparkSession, args: Namespace) -> TableSet:
    """Compact the small files that incremental loads leave in a store."""
    store = open_existing_store(spark, args.target)
    store.compact()
    return store


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def export_readings(spark: SparkSession, args: Namespace) -> TableSet:
    """Export all readings with their dimension names as CSV, newest first."""
    tables = inputs(spark, args, "readings", "sensors", "data_types", "plot_labels")
    return flat.export_readings(flat.denormalise_readings(*tables), args.target)


@commands.add(TARGET_OPTION)
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """List unreferenced directories under any job's target; run only while no job is writing."""
    for path in TableSet(spark, args.target, {}).unused_paths():
        print(path)
