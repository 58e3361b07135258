"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sensorloom.runtime.files import ManagedDirectory
from sensorloom.runtime.session import setting_by_default

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    If none is configured, only a local-mode session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sensorloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for a job that has no output path."""
    return ManagedDirectory(spark, get_shared_dir(spark), prefix).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage, for results that are consumed lazily."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staged(frame: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage ``frame`` as a temporary Parquet table for the duration of a ``with`` block.

    Useful for jobs with multiple outputs: the expensive step runs once, and each output reads
    only the columns it needs. The table is read with ``reader``, by default ``frame``'s session.
    """
    spark = frame.sparkSession
    staging_dir = ManagedDirectory(spark, get_shared_dir(spark), "staged")
    try:
        yield _write_and_read(frame, staging_dir.path, reader or spark)
    finally:
        staging_dir.discard()


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared directory. It is not cleaned up.

    Unlike a checkpoint, the table is columnar and gives the planner accurate size statistics.
    """
    return _write_and_read(
        frame, new_scratch_path(frame.sparkSession, "table"), frame.sparkSession
    )


def _write_and_read(frame: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    """Write to Parquet and read it back. By default, shuffle files are deleted immediately."""
    with setting_by_default(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path)
    return reader.read.schema(frame.schema).parquet(path)
