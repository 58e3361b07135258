"""Command registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sensorloom.schemas import INPUT_TABLES
from sensorloom.settings import (
    MAIN_NETWORK,
    SITE_STATION,
    DayRange,
    MessageSettings,
    RepairOrder,
)
from sensorloom.sinks.star import COMBINED_STATUS_TABLE_NAME, StarStore
from sensorloom.sinks.table_set import TableSet
from sensorloom.sources.landed import LANDED_READERS
from sensorloom.sources.tables import STORED_TABLES, read_table

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], TableSet | None]


class CommandGroup:
    """A command registry. Each handler's name and docstring become its command name and help."""

    def __init__(self) -> None:
        self._declared: dict[CommandHandler, Option] = {}

    def add(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        """Register the decorated function as a command with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self._declared[handler] = combine_options(*options)
            return handler

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        """Add a subparser for each registered command."""
        for handler, add_options in self._declared.items():
            name = handler.__name__.replace("_", "-")
            parser = add_parser(name, help=handler.__doc__, description=handler.__doc__)
            add_options(parser)
            parser.set_defaults(run=handler)


def option(*flags: str, **kwargs: Any) -> Option:
    """Define an option using the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def combine_options(*options: Option) -> Option:
    """Combine several options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def named_paths_option(
    flag: str, allowed_names: Collection[str], help_text: str, *, required: bool = False
) -> Option:
    """Define a repeatable option that takes a ``NAME=PATH`` value."""

    def parse(text: str) -> tuple[str, str]:
        name, _, path = text.partition("=")
        if name not in allowed_names or not path:
            raise ArgumentTypeError(
                f"expected NAME=PATH with a name among {', '.join(allowed_names)}"
            )
        return name, path

    kwargs = {
        "action": "append",
        "default": [],
        "metavar": "NAME=PATH",
        "required": required,
    }
    return option(flag, type=parse, help=help_text, **kwargs)


def network(default: int | None = MAIN_NETWORK) -> Option:
    """Define the ``--network`` option, which filters messages by network id."""

    def network_id(text: str) -> int | None:
        return None if text == "all" else int(text)

    help_text = f"id of the network to keep, or 'all' (default: {default or 'all'})"
    return option("--network", type=network_id, default=default, help=help_text)


def message_options(defaults: MessageSettings) -> Option:
    """Define the options read by ``parse_message_settings``."""
    return combine_options(
        network(defaults.network_id),
        option(
            "--name-prefixes",
            nargs="*",
            default=defaults.name_prefixes,
            help="names of the sensors whose raw data ends in a spurious value start with these",
        ),
        option(
            "--repairs",
            choices=[order.value for order in RepairOrder],
            default=defaults.repair_order.value,
            help="order of the vendor repairs (default: %(default)s)",
        ),
        option(
            "--delimiters",
            nargs="+",
            default=defaults.delimiters,
            help="separators of pieces",
        ),
        option(
            "--full-text",
            action="store_true",
            help="store texts without cutting them short",
        ),
    )


def parse_message_settings(args: Namespace) -> MessageSettings:
    """Build ``MessageSettings`` from the ``message_options`` arguments."""
    return MessageSettings(
        network_id=args.network,
        repair_order=RepairOrder(args.repairs),
        name_prefixes=tuple(args.name_prefixes),
        delimiters=tuple(args.delimiters),
        truncate=not args.full_text,
    )


def day(flag: str, help_text: str, *, required: bool = True) -> Option:
    """Define an option that takes an ISO date."""
    kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": required}
    return option(flag, help=help_text, **kwargs)


DAY_RANGE_OPTIONS = combine_options(
    day("--from-day", "first day (default: no limit)", required=False),
    day(
        "--until-day", "first day no longer wanted (default: no limit)", required=False
    ),
)


def parse_day_range(args: Namespace) -> DayRange:
    """Build a ``DayRange`` from the ``DAY_RANGE_OPTIONS`` arguments."""
    return DayRange(args.from_day, args.until_day)


TARGET_OPTION = option(
    "--target", required=True, help="folder of the tables that the job writes"
)
STATION_OPTION = option(
    "--station", default=SITE_STATION, help="GUID of the site's weather station"
)
LOAD_NAME_OPTION = option(
    "--load", required=True, help="name of this load; a repeated name does nothing"
)

INPUT_OPTIONS = combine_options(
    option("--data", help="folder that holds input tables as NAME.parquet"),
    option(
        "--store",
        help="star store to read sensors, types, labels, readings and status from",
    ),
    named_paths_option("--table", INPUT_TABLES, "Parquet files of one input table"),
    named_paths_option("--landed", LANDED_READERS, "raw JSON files of one input table"),
)


def inputs(spark: SparkSession, args: Namespace, *table_names: str) -> list[DataFrame]:
    """Read tables from the ``INPUT_OPTIONS`` sources; the most specific option takes precedence."""
    table_paths = dict(args.table)
    landed_paths = dict(args.landed)
    store = open_existing_store(spark, args.store) if args.store else None

    def read_input(name: str) -> DataFrame:
        if name in table_paths:
            return spark.read.schema(INPUT_TABLES[name]).parquet(table_paths[name])
        if name in landed_paths:
            return LANDED_READERS[name](spark, landed_paths[name])
        if store and name in STORED_TABLES:
            return (
                store.status_values()
                if name == COMBINED_STATUS_TABLE_NAME
                else store.read(name)
            )
        if args.data:
            return read_table(spark, args.data, name)
        raise SystemExit(
            f"this command reads {name}: give --data, --store, --table or --landed"
        )

    return [read_input(name) for name in table_names]


def open_existing_store(spark: SparkSession, root: str) -> StarStore:
    """Open a store or exit if it is missing, so a mistyped path is not read as an empty store."""
    store = StarStore(spark, root)
    if not store.exists("readings"):
        raise SystemExit(f"there is no star store at {root}")
    return store
