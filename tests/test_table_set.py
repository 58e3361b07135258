"""Tests for atomic multi-table commits and the scratch storage used by jobs."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from sensorloom.runtime import files
from sensorloom.runtime.scratch import get_shared_dir, staged
from sensorloom.schemas import DATE, LONG, struct
from sensorloom.sinks.table_set import Load, Table, TableSet
from sensorloom.sinks.upsert import upsert
from tests.support.compare import rows_of

TABLES = {
    "plain": Table(struct(id=LONG)),
    "text": Table(struct(id=LONG), "csv"),
    "daily": Table(struct(id=LONG, day=DATE), day_column="day"),
}
FIRST, SECOND = date(2021, 9, 1), date(2021, 9, 2)


@pytest.fixture
def reopen(spark, target):
    return lambda: TableSet(spark, target, TABLES)


def ids(df):
    return [value for (value,) in rows_of(df, "id")]


def with_day_column(df, day):
    return df.withColumn("day", lit(day))


def test_commit_appends_and_replaces_rows(spark, reopen):
    tables = reopen()
    assert ids(tables.read("plain")) == []
    tables.commit(append={"plain": spark.range(2), "text": spark.range(2)})
    initial_snapshot = tables.snapshot
    initial_text_df = tables.read("text")
    tables.commit(
        append={"plain": spark.range(2, 3)}, replace={"text": spark.range(5, 6)}
    )

    assert ids(reopen().read("plain")) == [0, 1, 2]
    assert ids(reopen().read("plain", since=initial_snapshot)) == [2]
    assert ids(reopen().read("text")) == [5]
    assert ids(initial_text_df) == [0, 1]
    assert [
        Path(path).name for path in tables.unused_paths()
    ] == initial_snapshot.folders["text"]


def test_failed_commit_rolls_back_and_leaves_no_orphan_files(spark, reopen):
    reopen().commit(append={"plain": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("disk on fire").alias("id"))
    with pytest.raises(Exception, match="disk on fire"):
        reopen().commit(
            replace={"plain": spark.range(9), "text": failing_df}, load=Load("feed")
        )
    assert ids(reopen().read("plain")) == [0]
    assert not reopen().has_load(Load("feed"))
    assert reopen().unused_paths() == []


def test_stale_writer_cannot_commit(spark, reopen):
    stale_writer = reopen()
    reopen().commit(append={"plain": spark.range(1)})
    with pytest.raises(RuntimeError, match="another job"):
        stale_writer.commit(append={"plain": spark.range(5)})
    assert ids(reopen().read("plain")) == [0]


def test_upsert_writes_only_incoming_rows_and_is_idempotent_per_load(spark, target):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("id").alias("id"))

    def reopen():
        return TableSet(
            spark, target, {"daily": replace(TABLES["daily"], combine=sum_by_day)}
        )

    row_df = spark.range(1, 2)
    upsert(
        reopen(),
        "daily",
        with_day_column(row_df, FIRST).union(with_day_column(row_df, SECOND)),
        Load("feed", 0),
    )
    initial_snapshot = reopen().snapshot
    first_day_files = reopen().read("daily", days=[FIRST]).inputFiles()
    for load_number in (2, 2, 0, 1, 1):
        upsert(
            reopen(),
            "daily",
            with_day_column(row_df, SECOND),
            Load("feed", load_number),
        )

    assert reopen().snapshot.loads == {"feed": [[0, 2]]}
    assert ids(spark.read.parquet(*reopen().paths("daily", initial_snapshot))) == [1, 1]
    assert rows_of(reopen().read("daily")) == [(1, FIRST), (3, SECOND)]
    reopen().compact()
    assert ids(spark.read.parquet(*reopen().paths("daily"))) == [1, 3]
    assert reopen().read("daily", days=[FIRST]).inputFiles() == first_day_files


@pytest.mark.parametrize("commits", [1, 2, 3, 8, 10_000])
def test_latest_commit_lookup_uses_few_existence_checks(
    reopen, target, monkeypatch, commits
):
    commits_dir = Path(target, "_commits")
    commits_dir.mkdir(parents=True)
    for version in range(1, commits + 1):
        old_format_commit = {
            "version": version,
            "folders": {},
            "loads": {"feed": version},
        }
        (commits_dir / f"{version:012d}.json").write_text(json.dumps(old_format_commit))
    exists_spy = Mock(wraps=files.exists)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.delattr(files, "names_in")

    tables = reopen()
    assert tables.snapshot.version == commits and exists_spy.call_count < 30
    assert tables.has_load(Load("feed", 1)) and not tables.has_load(
        Load("feed", commits + 1)
    )


def test_create_persists_table_schema(spark, reopen, target):
    reopen().create("daily")
    assert TableSet(spark, target, {}).stored_schema("daily") == TABLES["daily"].schema


def test_compaction_merges_only_new_folders_and_preserves_rows(spark, reopen, tmp_path):
    spark.range(100, 101).write.parquet(str(tmp_path / "outside"))
    tables = reopen()
    tables.link({"plain": str(tmp_path / "outside")})
    for row_id in range(4):
        row_df = spark.range(row_id, row_id + 1)
        tables.commit(append={"plain": row_df, "daily": with_day_column(row_df, FIRST)})
        if row_id % 2:
            tables.compact()

    assert ids(reopen().read("plain")) == [0, 1, 2, 3, 100]
    assert ids(reopen().read("daily", days=[FIRST])) == [0, 1, 2, 3]
    assert (len(tables.paths("plain")), len(tables.paths("daily"))) == (3, 2)


def test_truncating_and_dropping_tables_do_not_delete_files(spark, reopen):
    tables = reopen()
    tables.commit(append={"plain": spark.range(1)})
    [folder] = tables.paths("plain")
    tables.empty("plain", "text")
    assert (
        tables.exists("plain"),
        tables.exists("text"),
        ids(tables.read("plain")),
    ) == (
        True,
        False,
        [],
    )
    tables.drop("plain")
    assert not reopen().exists("plain")
    assert Path(folder).is_dir()


def test_staged_data_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(get_shared_dir(spark)).path)
        assert ids(staged_df) == [0, 1, 2]
    assert not path.parent.exists()


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
