"""Run the streaming jobs by replaying a directory of input tables into a new target."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom.plans.access import allowlist
from sensorloom.plans.weather import hourly
from sensorloom.runtime.scratch import new_scratch_path
from sensorloom.sinks.table_set import Table, TableSet
from sensorloom.sources.tables import read_table
from sensorloom.streaming import messages, pairing, silence
from sensorloom.streaming.memory import GuidDedupSpec


def _create_scratch_tables(
    spark: SparkSession, table_specs: Mapping[str, Table]
) -> TableSet:
    return TableSet(spark, new_scratch_path(spark, "stream"), table_specs)
