"""Commands that load, archive and export messages, polls and logons."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from sensorloom.cli.options import (
    DAY_RANGE_OPTIONS,
    INPUT_OPTIONS,
    LOAD_NAME_OPTION,
    TARGET_OPTION,
    CommandGroup,
    parse_day_range,
    inputs,
    message_options,
    parse_message_settings,
    named_paths_option,
    network,
    option,
    combine_options,
)
from sensorloom.operators.pivot import CELL_AGGREGATES
from sensorloom.plans.access import allowlist
from sensorloom.plans.history import backfill, merge, pivot, reconcile
from sensorloom.plans.history import export as history_export
from sensorloom.plans.legacy import export as legacy_export
from sensorloom.plans.legacy import migrate, vendor_csv
from sensorloom.plans.weather import csv_import, hourly, wide
from sensorloom.plans.webhook import archive, fields, ingest, validation
from sensorloom.settings import (
    EXPORT_SETTINGS,
    LOAD_SETTINGS,
    MAIN_NETWORK,
    WEATHER_METRICS,
)
from sensorloom.sinks.table_set import Load, TableSet
from sensorloom.sources.legacy import SOURCE_FORMATS, read_legacy

commands = CommandGroup()

_LEGACY_SOURCE_OPTIONS = combine_options(
    option(
        "--source", required=True, help="path, or catalog name, of the old flat table"
    ),
    option("--source-format", choices=SOURCE_FORMATS, default="parquet"),
)


@commands.add(INPUT_OPTIONS, TARGET_OPTION, message_options(LOAD_SETTINGS))
def ingest_posts(spark: SparkSession, args: Namespace) -> TableSet:
    """Load webhook posts into a star store."""
    store = ingest.open_for_posts(spark, args.target)
    [posts] = inputs(spark, args, "webhook_posts")
    ingest.ingest_posts(store, posts, settings=parse_message_settings(args))
    return store


@commands.add(INPUT_OPTIONS, TARGET_OPTION, network())
def validate_posts(spark: SparkSession, args: Namespace) -> TableSet:
    """Validate webhook posts and quarantine the invalid ones."""
    [posts] = inputs(spark, args, "webhook_posts")
    return validation.validate_posts(posts, args.target, args.network)


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def archive_posts(spark: SparkSession, args: Namespace) -> TableSet:
    """Archive unmodified webhook payloads, with raw CSV tables for both payload sections."""
    return archive.archive_posts(*inputs(spark, args, "webhook_posts"), args.target)


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def flatten_posts(spark: SparkSession, args: Namespace) -> TableSet:
    """Flatten webhook payloads into named fields."""
    return archive.flatten_posts(*inputs(spark, args, "webhook_posts"), args.target)


@commands.add(INPUT_OPTIONS, TARGET_OPTION)
def profile_payloads(spark: SparkSession, args: Namespace) -> TableSet:
    """Flatten all landed JSON to dotted column names, and profile every field."""
    sources = dict(
        zip(fields.PAYLOAD_SOURCES, inputs(spark, args, *fields.PAYLOAD_SOURCES))
    )
    return fields.write_payload_profiles(sources, args.target)


@commands.add(INPUT_OPTIONS, TARGET_OPTION, DAY_RANGE_OPTIONS)
def export_history(spark: SparkSession, args: Namespace) -> TableSet:
    """Export history pages as flat CSV records."""
    [pages] = inputs(spark, args, "history_pages")
    return history_export.export_history(pages, args.target, parse_day_range(args))


@commands.add(INPUT_OPTIONS, TARGET_OPTION, DAY_RANGE_OPTIONS)
def merge_history(spark: SparkSession, args: Namespace) -> TableSet:
    """Merge the history pulls and enrich them with sensor and gateway metadata."""
    return merge.merge_history(
        *_read_history_inputs(spark, args), args.target, parse_day_range(args)
    )


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    DAY_RANGE_OPTIONS,
    message_options(EXPORT_SETTINGS),
    option(
        "--aggregate",
        choices=list(CELL_AGGREGATES),
        default="sum",
        help="for shared cells",
    ),
)
def pivot_history(spark: SparkSession, args: Namespace) -> TableSet:
    """Write one pivoted table per sensor from the history."""
    settings = args.aggregate, parse_message_settings(args), parse_day_range(args)
    return pivot.pivot_history(
        *_read_history_inputs(spark, args), args.target, *settings
    )


@commands.add(
    INPUT_OPTIONS, TARGET_OPTION, DAY_RANGE_OPTIONS, message_options(LOAD_SETTINGS)
)
def backfill_history(spark: SparkSession, args: Namespace) -> TableSet:
    """Backfill a star store with missing messages from the history."""
    settings = parse_message_settings(args), parse_day_range(args)
    return backfill.backfill(*_read_history_inputs(spark, args), args.target, *settings)


@commands.add(INPUT_OPTIONS, TARGET_OPTION, DAY_RANGE_OPTIONS)
def unify_messages(spark: SparkSession, args: Namespace) -> TableSet:
    """Write a unified message log from the legacy table, webhook posts and history."""
    sources = inputs(spark, args, "legacy_messages", "webhook_posts", "history_pages")
    return reconcile.write_message_log(*sources, args.target, parse_day_range(args))


@commands.add(_LEGACY_SOURCE_OPTIONS, TARGET_OPTION, message_options(LOAD_SETTINGS))
def migrate_legacy(spark: SparkSession, args: Namespace) -> TableSet:
    """Migrate the legacy flat table into a star store, applying the vendor repairs."""
    return migrate.migrate(
        _read_legacy_source(spark, args), args.target, parse_message_settings(args)
    )


@commands.add(
    _LEGACY_SOURCE_OPTIONS, TARGET_OPTION, message_options(migrate.BULK_SETTINGS)
)
def normalise_legacy(spark: SparkSession, args: Namespace) -> TableSet:
    """Normalise the entire legacy flat table into a star store, without vendor repairs."""
    return migrate.bulk_normalise(
        _read_legacy_source(spark, args), args.target, parse_message_settings(args)
    )


@commands.add(
    option(
        "--workbook", required=True, help="folder with one CSV file or folder per sheet"
    ),
    TARGET_OPTION,
    message_options(migrate.SHEET_SETTINGS),
)
def import_sheets(spark: SparkSession, args: Namespace) -> TableSet:
    """Import sheets of packed messages into a star store."""
    return migrate.import_sheets(
        spark, args.workbook, args.target, parse_message_settings(args)
    )


@commands.add(
    option("--files", nargs="+", required=True, help="CSV files, or folders of them"),
    TARGET_OPTION,
    message_options(EXPORT_SETTINGS),
)
def import_vendor_csv(spark: SparkSession, args: Namespace) -> TableSet:
    """Import CSV files with vendor headers into one flat table, and export it per sensor."""
    sources = {path: path for path in args.files}
    return vendor_csv.import_vendor_files(
        spark, sources, args.target, parse_message_settings(args)
    )


@commands.add(_LEGACY_SOURCE_OPTIONS, TARGET_OPTION, message_options(EXPORT_SETTINGS))
def export_legacy(spark: SparkSession, args: Namespace) -> TableSet:
    """Repair and split the legacy flat table's rows, and export them as CSV per sensor."""
    messages = _read_legacy_source(spark, args)
    return legacy_export.export_per_sensor(
        messages, args.target, parse_message_settings(args)
    )


@commands.add(_LEGACY_SOURCE_OPTIONS, TARGET_OPTION, message_options(EXPORT_SETTINGS))
def pivot_legacy(spark: SparkSession, args: Namespace) -> TableSet:
    """Write one pivoted table of string values per sensor from the legacy flat table."""
    return legacy_export.pivot_as_text(
        _read_legacy_source(spark, args), args.target, parse_message_settings(args)
    )


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    DAY_RANGE_OPTIONS,
    option(
        "--period-minutes",
        type=int,
        default=60,
        help="length of a period (default: 60)",
    ),
)
def resample_weather(spark: SparkSession, args: Namespace) -> TableSet:
    """Resample weather metrics to period means and write them as one wide table."""
    [polls] = inputs(spark, args, "weather_polls")
    return wide.write_hourly_wide(
        polls, args.target, parse_day_range(args), args.period_minutes
    )


@commands.add(
    option("--folder", required=True, help="holds device_guid=…/metric=…/FILE"),
    TARGET_OPTION,
)
def import_weather_csv(spark: SparkSession, args: Namespace) -> TableSet:
    """Load new two-column weather CSV files, keyed by Datetime, into a table of polls."""
    return csv_import.import_series_files(spark, args.folder, args.target)


@commands.add(
    named_paths_option("--series", WEATHER_METRICS, "CSV of one metric", required=True),
    TARGET_OPTION,
)
def join_weather(spark: SparkSession, args: Namespace) -> TableSet:
    """Join CSV time series (time, value and optional station) on exact timestamps."""
    return wide.join_series_files(spark, dict(args.series), args.target)


@commands.add(
    INPUT_OPTIONS,
    TARGET_OPTION,
    option("--fetch", type=int, required=True, help="the fetch's number"),
)
def merge_weather(spark: SparkSession, args: Namespace) -> TableSet:
    """Idempotently merge a numbered fetch of polls into the stored hourly means."""
    tables = TableSet(spark, args.target, hourly.HOURLY_TABLES)
    hourly.merge_polls(
        tables, *inputs(spark, args, "weather_polls"), Load("fetch", args.fetch)
    )
    return tables


@commands.add(INPUT_OPTIONS, TARGET_OPTION, LOAD_NAME_OPTION)
def merge_logons(spark: SparkSession, args: Namespace) -> TableSet:
    """Idempotently merge a batch of logons into the attempt counters of blocked addresses."""
    tables = TableSet(spark, args.target, allowlist.COUNTER_TABLES)
    logons, allowlist_entries = inputs(spark, args, "logon_events", "ip_allowlist")
    allowlist.merge_attempts(tables, logons, Load(args.load), allowlist_entries)
    return tables


def _read_history_inputs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return inputs(spark, args, "history_pages", "device_lists")


def _read_legacy_source(spark: SparkSession, args: Namespace) -> DataFrame:
    default_network_id = MAIN_NETWORK if args.network is None else args.network
    return read_legacy(spark, args.source, args.source_format, default_network_id)
