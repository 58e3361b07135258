"""SparkSession setup for the CLI, and helpers for scoped configuration defaults."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry compresses so well that the default of 1 MB would leave small loads on one core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streams checkpoint small DataFrames in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A star schema load overflows the default codegen cache, forcing recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_defaults_lock = threading.Lock()
_active_default_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "sensorloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; resource sizing is left to ``spark-submit``.

    Results never depend on these settings, so the library also runs on a session of your own.
    """
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def setting_by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless the session already sets it.

    Blocks may overlap across threads; the value then stays set until the last block exits.
    """
    with _defaults_lock:
        use_default = (
            _active_default_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if use_default:
            _active_default_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _defaults_lock:
            if use_default and (
                remaining_refs := _active_default_counts.pop((spark, key)) - 1
            ):
                _active_default_counts[spark, key] = remaining_refs
            elif use_default:
                spark.conf.unset(key)


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a DataFrame into ``spark``, applying ``defaults`` for config keys it has not set.

    A file source uses the config of the session that created it, even if it is listed and scanned
    later. ``read_fn`` therefore gets an isolated session, so no other source is affected.
    """
    isolated_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    read_fn(isolated_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
