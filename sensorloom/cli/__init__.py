"""Load, maintain and analyse building-sensor and weather telemetry with Spark."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorloom.cli import jobs, reports, store, streams
from sensorloom.runtime.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="sensorloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for module in (jobs, store, reports, streams):
        module.commands.add_to(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, compact tables with partial aggregates, and print the output table paths."""
    args = build_parser().parse_args(argv)
    if output := args.run(spark or build_session(), args):
        if tables_to_compact := [
            name for name, table in output.tables.items() if table.combine
        ]:
            output.compact(*tables_to_compact)
        for name in output.tables:
            for path in output.paths(name):
                print(f"{name}\t{path}")
