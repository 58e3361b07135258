"""Atomic commits across a job's output tables.

Spark writes every change to new directories, ``<root>/<table>/load=<n>-<random>``. A small commit
file, ``<root>/_commits/<n>.json``, then lists the directories that make up each table. A job that
fails before writing that file leaves the tables unchanged. Committed directories are never
modified or deleted, so readers keep a consistent snapshot while a job runs. The only data that
moves is the replaced version of an export (see :class:`Table`).
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.functions import exact_column
from sensorloom.operators.frames import empty_frame
from sensorloom.operators.joins import exclude_existing_keys
from sensorloom.runtime import files
from sensorloom.runtime.concurrent import run_concurrently
from sensorloom.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS

Frames = Mapping[str, DataFrame]

# Multiline CSV files are not splittable, so limit the rows that a single task has to read.
MAX_CSV_ROWS_PER_FILE = 2_000_000

_LOAD_PREFIX = "load="
_MERGED_SUFFIX = "-merged"
_REPLACED = "_replaced"


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    ``folder_by`` lists partition columns. ``day_column`` partitions by date, and also lets
    individual days be read and replaced. With ``rebalance``, rows are rebalanced before writing so
    that a small partition gets one file and a large one is written by many tasks.

    An ``export`` is meant for external readers: ``<root>/<table>`` holds only its current rows,
    and replaced versions are archived under ``<root>/_replaced``. A table with ``combine`` has one
    row per key and is merge-on-read: loads append partial rows, which that function merges.
    """

    schema: StructType
    format: str = "parquet"
    folder_by: tuple[str, ...] = ()
    day_column: str | None = None
    rebalance: bool = True
    export: bool = False
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """All partition columns, starting with ``day_column`` if it is set."""
        return (self.day_column, *self.folder_by) if self.day_column else self.folder_by


class Load(NamedTuple):
    """Identifies a batch of rows. Loads are numbered per source and may arrive out of order."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The state recorded in a commit file.

    Holds each table's directories and schema, each source's committed load numbers as ranges,
    and the source that last changed any rows (None if that commit specified no load).
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, list[list[int]]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    last_source: str | None = None

    @classmethod
    def parse(cls, commit_json: str) -> Snapshot:
        """Parse a commit file. The legacy format stores only the highest load number per source."""
        payload = json.loads(commit_json)
        loads = {
            s: [[0, n]] if isinstance(n, int) else n
            for s, n in payload["loads"].items()
        }
        return cls(**payload | {"loads": loads})


class TableSet:
    """The tables under one root, as of the latest commit at the time the set is opened.

    Each root should have a single writer at a time. Committing from a stale snapshot fails.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables)
        self._commits = f"{self.root}/_commits"
        self.snapshot = self._latest_snapshot()

    def exists(self, name: str) -> bool:
        """Return whether a table exists in the current snapshot, even if it is empty."""
        return name in self.snapshot.folders

    def has_load(self, load: Load) -> bool:
        """Return whether a load is already committed, in which case a replay must be a no-op."""
        ranges = self.snapshot.loads.get(load.source, ())
        return any(first <= load.number <= last for first, last in ranges)

    def highest_load(self, source: str) -> int:
        """Return the highest committed load number for a source, or -1 if there is none."""
        return max(
            (last for _, last in self.snapshot.loads.get(source, ())), default=-1
        )

    def stored_schema(self, name: str) -> StructType:
        """Return the schema that an existing table was created or last written with."""
        return StructType.fromJson(self.snapshot.schemas[name])

    def paths(self, name: str, since: Snapshot | None = None) -> list[str]:
        """Return a table's data paths, optionally only those added after ``since``."""
        previous_dirs = set(since.folders.get(name, ())) if since else set()
        folders = self.snapshot.folders.get(name, ())
        return [
            self._path(name, folder)
            for folder in folders
            if folder not in previous_dirs
        ]

    def read(
        self,
        name: str,
        *,
        days: Collection[date] | None = None,
        since: Snapshot | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to ``days`` or to the rows written after ``since``."""
        paths = self.paths(name, since)
        if days is not None:
            requested_days = {day.isoformat() for day in days}
            paths = [
                path for path in paths if _parse_partition_day(path) in requested_days
            ]
        return self._read_paths(name, paths)

    def unseen(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not already in the table."""
        return (
            exclude_existing_keys(df, self.read(name), keys) if self.paths(name) else df
        )

    def commit(
        self,
        *,
        append: Frames | None = None,
        replace: Frames | None = None,
        load: Load | None = None,
    ) -> None:
        """Write to multiple tables concurrently, then commit all changes atomically."""
        replace = replace or {}
        previous_dirs = self.snapshot.folders
        folders = dict(previous_dirs)
        for name, new_dirs in self._write_all({**(append or {}), **replace}).items():
            folders[name] = (
                new_dirs if name in replace else previous_dirs.get(name, []) + new_dirs
            )
        self._publish(folders, load)
        for name in replace:
            if self.tables[name].export:
                self._set_aside_replaced(name)

    def compact(self, *names: str) -> None:
        """Compact the small load directories of the named Parquet tables (all by default).

        Linked files and previously compacted directories are skipped, so the cost depends on the
        rows loaded since the last compaction. Partial rows are merged with the existing rows of
        their table or day partition. ``read(since=...)`` treats the compacted rows as new.
        """
        candidate_dirs = {
            n: self._loose_folders(n) for n in names or self.tables if self.exists(n)
        }
        dfs = {
            name: self._read_paths(name, [self._path(name, f) for f in folders]).hint(
                "rebalance"
            )
            for name, folders in candidate_dirs.items()
            if self.tables[name].format == "parquet" and len(folders) > 1
        }
        folders = dict(self.snapshot.folders)
        for name, new_dirs in self._write_all(dfs, _MERGED_SUFFIX).items():
            folders[name] = [
                folder for folder in folders[name] if folder not in candidate_dirs[name]
            ] + new_dirs
        if dfs:
            self._publish(folders, same_rows=True)

    def unused_paths(self) -> list[str]:
        """List the orphaned directories left by replaced tables and failed jobs, for manual cleanup."""
        orphaned_paths = []
        for name in files.names_in(self.spark, self.root):
            active_dirs = {
                folder.partition("/")[0]
                for folder in self.snapshot.folders.get(name, ())
            }
            entries = files.names_in(self.spark, f"{self.root}/{name}")
            load_dirs = (
                folder for folder in entries if folder.startswith(_LOAD_PREFIX)
            )
            orphaned_paths += [
                f"{self.root}/{name}/{folder}"
                for folder in load_dirs
                if folder not in active_dirs
            ]
        archive_dir = f"{self.root}/{_REPLACED}"
        return orphaned_paths + [
            f"{archive_dir}/{name}" for name in files.names_in(self.spark, archive_dir)
        ]

    def link(self, sources: Mapping[str, str], load: Load | None = None) -> None:
        """Register existing files as tables. The files are read in place and never modified."""
        linked_paths = {
            name: [files.qualify_path(self.spark, path)]
            for name, path in sources.items()
        }
        self._publish({**self.snapshot.folders, **linked_paths}, load)

    def create(self, *names: str) -> None:
        """Create the named tables with their declared schemas if they do not exist."""
        self._publish({**{name: [] for name in names}, **self.snapshot.folders})

    def empty(self, *names: str) -> None:
        """Truncate the named tables if they exist."""
        self._publish(
            {**self.snapshot.folders, **{n: [] for n in names if self.exists(n)}}
        )

    def drop(self, *names: str) -> None:
        """Drop the named tables if they exist."""
        self._publish(
            {
                n: folders
                for n, folders in self.snapshot.folders.items()
                if n not in names
            }
        )

    def _path(self, name: str, folder: str) -> str:
        return folder if _is_external_path(folder) else f"{self.root}/{name}/{folder}"

    def _read_paths(self, name: str, paths: list[str]) -> DataFrame:
        table = self.tables[name]
        if not paths:
            return empty_frame(self.spark, table.schema)
        reader = self.spark.read.format(table.format).schema(table.schema)
        if table.format == "csv":
            reader = reader.options(**READ_OPTIONS)
        if table.partition_columns:
            reader = reader.option("basePath", f"{self.root}/{name}")
        df = _cast_to_schema(reader.load(paths), table)
        if table.combine and _find_dirs_with_overlapping_keys(paths, table):
            return _cast_to_schema(table.combine(df), table)
        return df

    def _loose_folders(self, name: str) -> list[str]:
        table = self.tables[name]
        folders = self.snapshot.folders[name]
        if table.combine:
            return _find_dirs_with_overlapping_keys(folders, table)
        return [
            folder
            for folder in folders
            if not _is_external_path(folder) and _MERGED_SUFFIX not in folder
        ]

    def _set_aside_replaced(self, name: str) -> None:
        active_dirs = {
            folder.partition("/")[0] for folder in self.snapshot.folders[name]
        }
        archive_dir = f"{self.root}/{_REPLACED}/{name}"
        for folder in files.names_in(self.spark, f"{self.root}/{name}"):
            if folder.startswith(_LOAD_PREFIX) and folder not in active_dirs:
                files.make_directory(self.spark, archive_dir)
                files.move(
                    self.spark, self._path(name, folder), f"{archive_dir}/{folder}"
                )

    def _latest_snapshot(self) -> Snapshot:
        """Read the latest commit. Versions are contiguous, so binary search avoids listing them."""

        def is_missing(version: int) -> bool:
            return not files.exists(
                self.spark, f"{self._commits}/{_commit_file_name(version)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )
        if not latest_version:
            return Snapshot()
        commit_json = files.read_first_line(
            self.spark, f"{self._commits}/{_commit_file_name(latest_version)}"
        )
        return Snapshot.parse(commit_json)

    def _publish(
        self,
        folders: dict[str, list[str]],
        load: Load | None = None,
        *,
        same_rows: bool = False,
    ) -> None:
        previous = self.snapshot
        loads = dict(self.snapshot.loads)
        if load:
            loads[load.source] = _add_to_ranges(loads.get(load.source, []), load.number)
        all_schemas = previous.schemas | {
            n: table.schema.jsonValue() for n, table in self.tables.items()
        }
        schemas = {
            name: schema for name, schema in all_schemas.items() if name in folders
        }
        source = previous.last_source if same_rows else load and load.source
        snapshot = Snapshot(previous.version + 1, folders, loads, schemas, source)
        name = _commit_file_name(snapshot.version)
        commit_json = json.dumps(asdict(snapshot))
        try:
            files.write_line_atomically(self.spark, self._commits, name, commit_json)
        except FileExistsError as error:
            raise RuntimeError(
                f"another job has written to {self.root}; run again"
            ) from error
        self.snapshot = snapshot

    def _write_all(self, dfs: Frames, suffix: str = "") -> dict[str, list[str]]:
        prefix = f"{_LOAD_PREFIX}{self.snapshot.version + 1:06d}{suffix}"
        targets = {
            n: files.ManagedDirectory(self.spark, f"{self.root}/{n}", prefix)
            for n in dfs
        }
        try:
            return run_concurrently(
                self.spark, lambda n: self._write(n, dfs[n], targets[n]), dfs
            )
        except Exception:
            for target in targets.values():
                target.discard()
            raise

    def _write(
        self, name: str, df: DataFrame, target: files.ManagedDirectory
    ) -> list[str]:
        table = self.tables[name]
        output_df = _cast_to_schema(df, table)
        if table.partition_columns and table.rebalance:
            output_df = output_df.hint("rebalance", *table.partition_columns)
        writer = output_df.write.format(table.format).partitionBy(
            *table.partition_columns
        )
        if table.format == "csv":
            writer = writer.options(
                **WRITE_OPTIONS, maxRecordsPerFile=MAX_CSV_ROWS_PER_FILE
            )
        writer.save(target.path)
        if table.day_column:
            return [
                f"{target.name}/{day}"
                for day in files.names_in(self.spark, target.path)
            ]
        return [target.name]


def write_table(
    df: DataFrame, root: str, name: str, file_format: str = "parquet"
) -> TableSet:
    """Write ``df`` as an export table, replacing any existing table with that name."""
    table_set = TableSet(
        df.sparkSession, root, {name: Table(df.schema, file_format, export=True)}
    )
    table_set.commit(replace={name: df})
    return table_set


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*(exact_column(f.name).cast(f.dataType) for f in table.schema))


def _find_dirs_with_overlapping_keys(folders: list[str], table: Table) -> list[str]:
    """Return the directories that may share keys with another directory in ``folders``."""
    if table.day_column is None:
        return folders if len(folders) > 1 else []
    dirs_per_day = Counter(map(_parse_partition_day, folders))
    return [
        folder for folder in folders if dirs_per_day[_parse_partition_day(folder)] > 1
    ]


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add a number to sorted ranges. Consecutive streaming batch IDs merge into a single range."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return merged


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _is_external_path(folder: str) -> bool:
    return ":/" in folder


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
