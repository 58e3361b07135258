"""Stateful deduplication that tracks stored message GUIDs in the streaming state store.

Checking a batch's GUIDs against the tables requires a full scan. Spark's state store supports
lookups by key, so the cost scales with the batch size instead. State never expires. It is seeded
from the tables whenever another job has written to them, and only then are they scanned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, lower

from sensorloom.runtime import files
from sensorloom.schemas import BOOLEAN, GUID, struct, string_struct
from sensorloom.sinks.table_set import TableSet

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Each seed includes one marker row that identifies the micro-batch in which it is read.
_SEED_SCHEMA = struct(string_struct(GUID), marks_seed=BOOLEAN)


@dataclass(frozen=True)
class GuidDedupSpec:
    """A step's target ``table`` and the function that extracts the ``messages`` to deduplicate."""

    table: str
    messages: Callable[[DataFrame], DataFrame]

    def with_new_guids(
        self, stream_df: DataFrame, tables: TableSet, source: str
    ) -> DataFrame:
        """Union the input stream with one extra row for the first occurrence of each GUID."""
        spark = tables.spark
        seed_dir = f"{tables.root}/_progress/{source}-seeds"
        files.make_directory(spark, seed_dir)
        if tables.snapshot.last_source != source and tables.paths(self.table):
            self._write_seed(tables, seed_dir)
        seed_guids = (
            spark.readStream.schema(_SEED_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(seed_dir)
        )
        all_guids = _to_non_seed_guids(self.messages(stream_df)).union(seed_guids)
        # Spark rejects existing state if the key's nullability changes between runs.
        new_guids = all_guids.fillna({GUID: ""}).dropDuplicates([GUID])
        return stream_df.unionByName(new_guids, allowMissingColumns=True)

    @staticmethod
    def split(
        batch: DataFrame, tables: TableSet, source: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split a materialized batch into its input rows and its new GUIDs.

        The GUIDs are ``None`` while the state is still being seeded.
        """
        input_df = batch.where(isnull(GUID))
        new_guids = batch.where(isnotnull(GUID))
        is_current = (
            tables.snapshot.last_source == source
            and new_guids.where("marks_seed").isEmpty()
        )
        return input_df.drop(*_SEED_SCHEMA.names), (
            new_guids.select(GUID) if is_current else None
        )

    def _write_seed(self, tables: TableSet, seed_dir: str) -> None:
        spark = tables.spark
        name = f"version-{tables.snapshot.version}"
        if files.exists(spark, f"{seed_dir}/{name}"):
            return
        staging_dir = files.ManagedDirectory(spark, seed_dir, "_draft")
        marker_df = spark.range(1, numPartitions=1).select(
            lit(staging_dir.name), lit(True)
        )
        _to_non_seed_guids(tables.read(self.table)).distinct().union(
            marker_df
        ).write.parquet(staging_dir.path)
        files.move(spark, staging_dir.path, f"{seed_dir}/{name}")


def _to_non_seed_guids(messages: DataFrame) -> DataFrame:
    return messages.select(lower(GUID).alias(GUID), lit(False).alias("marks_seed"))
