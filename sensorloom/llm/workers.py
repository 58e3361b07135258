"""Run this package's NumPy code on Spark's Python workers in size-limited batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import sensorloom
from sensorloom.llm.arrays import chunk_by_weight
from sensorloom.runtime import files
from sensorloom.runtime.scratch import new_scratch_path

BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(sensorloom.__file__).parent

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit if it is unset."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _prepare_lock:
        # If the package was imported from an archive, it was already shipped with the job.
        if spark.sparkContext not in _prepared_contexts and _PACKAGE.is_dir():
            archive_uri = files.qualify_path(
                spark, f"{new_scratch_path(spark, 'library')}.zip"
            )
            files.write_bytes(spark, archive_uri, _zip_package())
            spark.sparkContext.addPyFile(archive_uri)
            _prepared_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def text_slices(texts: pa.Array, max_bytes: int = 2 * BATCH_BYTES) -> Iterator[slice]:
    """Return slices of ``texts`` of at most ``max_bytes`` each. Oversized texts are not split."""
    return chunk_by_weight(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), max_bytes
    )


def iter_releasing_memory[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield each batch, then release unused Arrow memory, since workers are reused across tasks."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 2 * BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``batch_fn``, which maps a chunk of texts to one value per text."""
    prepare_workers(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            for chunk in text_slices(texts, max_bytes):
                yield batch_fn(texts[chunk])

    return arrow_udf(apply_in_chunks, return_type)
