"""Shared classifier training utilities: stratified sampling, softmax and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

MAX_LABELS = 512

_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``rows`` and ``text_bytes`` in a sample, split evenly across its labels."""

    rows: int
    text_bytes: int


def downsample_by_label(
    df: DataFrame, key: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Return a stratified sample of about ``target_rows`` rows and the number of distinct labels.

    Each ``label`` gets an equal quota; labels below the quota keep all their rows. Sampling uses
    the hash of ``key``, so the result is independent of partitioning.
    """
    labeled = df.where(col("label").isNotNull())
    label_counts = labeled.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    if not label_counts:
        return labeled, 0
    labels, counts = zip(*label_counts)
    thresholds = [
        _SAMPLING_HASH_RANGE * target_rows / len(label_counts) / count
        for count in counts
    ]
    threshold = map_from_arrays(lit(list(labels)), lit(thresholds))[col("label")]
    return labeled.where(
        pmod(xxhash64(key), lit(_SAMPLING_HASH_RANGE)) < threshold
    ), len(label_counts)


def collect_sample(df: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect distinct (``text``, ``label``) pairs up to ``limits``, skipping nulls and empty text."""
    downsampled, n_labels = downsample_by_label(
        df.select("text", "label"), "text", limits.rows
    )
    max_rows, max_bytes = (
        limit // max(n_labels, 1) for limit in (limits.rows, limits.text_bytes)
    )
    text_bytes = octet_length("text")
    candidates = downsampled.where(text_bytes.between(1, max_bytes)).distinct()
    window = Window.partitionBy("label").orderBy("draw")
    within_limits = (row_number().over(window) <= max_rows) & (
        F.sum(text_bytes).over(window) <= max_bytes
    )
    sample = (
        candidates.withColumn("draw", xxhash64("text"))
        .withColumn("fits", within_limits)
        .where("fits")
    )
    sorted_sample = sample.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    pa.default_memory_pool().release_unused()
    return sorted_sample


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


class Adam:
    """Adam optimizer (Kingma and Ba) with a learning rate that decays to zero by ``steps``."""

    def __init__(
        self, params: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self._rate * min(1, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        step_size *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
