"""Streaming commands that update tables as files arrive in a source directory."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from sensorloom.cli.options import (
    INPUT_OPTIONS,
    STATION_OPTION,
    TARGET_OPTION,
    CommandGroup,
    inputs,
    message_options,
    parse_message_settings,
    network,
    option,
    combine_options,
)
from sensorloom.plans.access import allowlist
from sensorloom.plans.weather import hourly
from sensorloom.plans.webhook.ingest import ingest_posts, open_for_posts
from sensorloom.settings import LOAD_SETTINGS
from sensorloom.sinks.table_set import TableSet
from sensorloom.streaming import messages, pairing, silence
from sensorloom.streaming.ingest import (
    ingested_guids,
    open_for_files,
    start_file_ingest,
)
from sensorloom.streaming.memory import GuidDedupSpec
from sensorloom.streaming.runner import BatchStep, read_stream, start_stream

commands = CommandGroup()

_STREAM_OPTIONS = combine_options(
    option("--source", required=True, help="folder in which the stream's files arrive"),
    TARGET_OPTION,
    option(
        "--every", help="keep running, with batches this far apart, such as '1 minute'"
    ),
    option("--max-files", type=int, help="most files in one batch"),
)


@commands.add(
    _STREAM_OPTIONS,
    message_options(LOAD_SETTINGS),
    option(
        "--source-format",
        choices=["parquet", "json"],
        default="parquet",
        help="rows of posts, or one raw payload per file (default: %(default)s)",
    ),
)
def stream_ingest(spark: SparkSession, args: Namespace) -> TableSet:
    """Stream incoming webhook posts into a star store."""
    settings = parse_message_settings(args)
    if args.source_format == "json":
        store = open_for_files(spark, args.target)
        trigger_options = {"every": args.every, "max_files_per_batch": args.max_files}
        start_file_ingest(
            store, args.source, settings, **trigger_options
        ).awaitTermination()
        return store
    store = open_for_posts(spark, args.target, csv_log=False)
    step = partial(ingest_posts, settings=settings)
    return _run_stream(
        store, "webhook_posts", step, args, ingested_guids(settings.network_id)
    )


@commands.add(_STREAM_OPTIONS)
def stream_messages(spark: SparkSession, args: Namespace) -> TableSet:
    """Deduplicate and append sensor messages from incoming posts."""
    tables = TableSet(spark, args.target, messages.MESSAGE_TABLES)
    dedup_spec = messages.build_message_dedup_spec()
    return _run_stream(
        tables, "webhook_posts", messages.pass_on_new_messages, args, dedup_spec
    )


@commands.add(_STREAM_OPTIONS)
def stream_sensor_state(spark: SparkSession, args: Namespace) -> TableSet:
    """Maintain the latest state of each device from incoming posts."""
    tables = TableSet(spark, args.target, messages.STATE_TABLES)
    return _run_stream(tables, "webhook_posts", messages.update_sensor_states, args)


@commands.add(_STREAM_OPTIONS, network())
def stream_measurands(spark: SparkSession, args: Namespace) -> TableSet:
    """Update hourly statistics per sensor and measurand from incoming posts."""
    tables = TableSet(spark, args.target, messages.MEASURAND_TABLES)
    step = partial(messages.update_hourly_measurands, network_id=args.network)
    return _run_stream(
        tables,
        "webhook_posts",
        step,
        args,
        messages.build_measurand_dedup_spec(args.network),
    )


@commands.add(
    _STREAM_OPTIONS,
    option("--silence-minutes", type=int, default=silence.SILENCE_THRESHOLD_MINUTES),
)
def stream_silence(spark: SparkSession, args: Namespace) -> TableSet:
    """Open and close alerts for gateways that stop posting."""
    tables = TableSet(spark, args.target, silence.SILENCE_TABLES)
    step = partial(silence.update_alerts, silence_minutes=args.silence_minutes)
    return _run_stream(tables, "webhook_posts", step, args)


@commands.add(_STREAM_OPTIONS)
def stream_weather(spark: SparkSession, args: Namespace) -> TableSet:
    """Update hourly weather means from incoming polls."""
    tables = TableSet(spark, args.target, hourly.HOURLY_TABLES)
    return _run_stream(tables, "weather_polls", hourly.merge_polls, args)


@commands.add(_STREAM_OPTIONS, INPUT_OPTIONS)
def stream_logons(spark: SparkSession, args: Namespace) -> TableSet:
    """Update the attempt counters of blocked addresses from incoming logons."""
    tables = TableSet(spark, args.target, allowlist.COUNTER_TABLES)
    [allowlist_entries] = inputs(spark, args, "ip_allowlist")
    step = partial(allowlist.merge_attempts, allowlist=allowlist_entries)
    return _run_stream(tables, "logon_events", step, args)


@commands.add(
    _STREAM_OPTIONS,
    option("--polls", required=True, help="folder in which polls arrive"),
    INPUT_OPTIONS,
    STATION_OPTION,
)
def stream_pairs(spark: SparkSession, args: Namespace) -> TableSet:
    """Join incoming indoor temperature readings with incoming outdoor polls."""
    temperature_stream = pairing.union_temperature_streams(
        read_stream(spark, args.source, "readings", args.max_files),
        read_stream(spark, args.polls, "weather_polls", args.max_files),
        *inputs(spark, args, "plot_labels"),
        args.station,
    )
    tables = TableSet(spark, args.target, pairing.PAIRING_TABLES)
    start_stream(
        temperature_stream, tables, pairing.append_pairs, every=args.every
    ).awaitTermination()
    return tables


def _run_stream(
    tables: TableSet,
    source_table: str,
    step: BatchStep,
    args: Namespace,
    memory: GuidDedupSpec | None = None,
) -> TableSet:
    source_stream = read_stream(tables.spark, args.source, source_table, args.max_files)
    start_stream(
        source_stream, tables, step, every=args.every, memory=memory
    ).awaitTermination()
    return tables
