"""Language identification using a byte-level bidirectional recurrent network.

Following Kocmi and Bojar, "LanideNN" (2017), each text is split into consecutive windows and language
probabilities are predicted per byte. Their mean over the text determines the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from sensorloom.llm.arrays import RaggedArray, ragged_ranges
from sensorloom.llm.corpus import pack_row_struct, unpack_row_struct
from sensorloom.llm.gru import PADDING, ByteGru
from sensorloom.llm.training import Adam, SampleLimits, collect_sample
from sensorloom.llm.workers import make_text_udf

UNDETERMINED = "und"
WINDOW_BYTES = 48

_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageIdTrainingConfig:
    """Training hyperparameters. Each step draws random windows from the size-limited ``sample``.

    ``units`` is the hidden size per direction; by default it scales with the number of languages.
    """

    sample: SampleLimits = SampleLimits(rows=6000, text_bytes=24 << 20)
    units: int | None = None
    steps: int = 300
    batch_windows: int = 96
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: a ``network`` and its output labels, ``languages``."""

    languages: tuple[str, ...]
    network: ByteGru

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        text_bytes = RaggedArray.of_bytes(texts)
        totals = np.zeros((len(text_bytes), len(self.languages)))
        for text_indices, valid_mask, probabilities in self._read(text_bytes):
            probabilities *= valid_mask[:, None].astype(np.float32)
            np.add.at(totals, text_indices, probabilities.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)

    def label_bytes(self, text: str) -> list[str]:
        """Predict the most likely language for each UTF-8 byte of ``text``."""
        labels = []
        for _, valid_mask, probabilities in self._read(
            RaggedArray.of_bytes(pa.array([text]))
        ):
            labels.extend(probabilities.argmax(axis=1).T[valid_mask.T])
        return [self.languages[label] for label in labels]

    def _read(
        self, text_bytes: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, non-padding mask, probabilities) for each batch of windows."""
        window_indices = ragged_ranges(
            np.zeros(len(text_bytes), np.int64), -(-text_bytes.lengths // WINDOW_BYTES)
        )
        text_indices = window_indices.owners()
        for start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                text_bytes,
                text_indices[batch],
                window_indices.values[batch] * WINDOW_BYTES,
            )
            yield text_indices[batch], windows != PADDING, self.network.probabilities(
                windows
            )


def train_identifier(
    docs: DataFrame, config: LanguageIdTrainingConfig = LanguageIdTrainingConfig()
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, skipping rows where either is null.

    With no training examples, the only language is ``und``.
    """
    sample = collect_sample(
        docs.select("text", col("lang").alias("label")), config.sample
    )
    return fit_identifier(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), config
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score``, and the full ``lang_probabilities`` map.

    Texts that are null or contain no letters get ``und``, a score of 0 and null probabilities.
    Ties between languages are broken alphabetically.
    """
    identifier_broadcast = docs.sparkSession.sparkContext.broadcast(identifier)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        pooled = identifier_broadcast.value.pooled(texts)
        return RaggedArray(
            pooled.ravel(), pooled.shape[1] * np.arange(len(texts) + 1)
        ).to_lists()

    pooled = make_text_udf(docs.sparkSession, predict_probabilities, "array<double>")(
        "row.text"
    )
    scored = pack_row_struct(docs).withColumn(
        "pooled", when(col("row.text").rlike(r"\p{L}"), pooled)
    )
    languages = lit(list(identifier.languages))
    max_probability = array_max("pooled")
    predicted_language = element_at(
        languages, array_position("pooled", max_probability).cast("int")
    )
    return unpack_row_struct(
        scored,
        lang_pred=when(isnull("pooled"), UNDETERMINED).otherwise(predicted_language),
        lang_score=coalesce(max_probability, lit(0.0)),
        lang_probabilities=map_from_arrays(languages, "pooled"),
    )


def fit_identifier(
    texts: pa.Array, langs: list[str], config: LanguageIdTrainingConfig
) -> LanguageIdentifier:
    """Train on windows sampled uniformly across languages, randomly truncating about a fifth."""
    languages, labels = np.unique(langs or [UNDETERMINED], return_inverse=True)
    rng = np.random.default_rng(config.seed)
    units = config.units or 8 * int(np.ceil(np.sqrt(len(languages) / 4)))
    network = ByteGru.initial(units, len(languages), rng)
    text_bytes = RaggedArray.of_bytes(texts)
    sampling_probs = 1 / (len(languages) * np.bincount(labels)[labels])
    optimiser = Adam(network, config.rate, config.steps)
    for _ in range(config.steps if len(languages) > 1 else 0):
        text_indices = rng.choice(len(labels), config.batch_windows, p=sampling_probs)
        starts = rng.integers(
            np.maximum(text_bytes.lengths[text_indices] - WINDOW_BYTES, 0),
            endpoint=True,
        )
        windows = _extract_windows(text_bytes, text_indices, starts)
        max_lengths = rng.integers(4, 5 * WINDOW_BYTES, len(text_indices))
        windows[np.arange(WINDOW_BYTES)[:, None] >= max_lengths] = PADDING
        optimiser.step(
            _clip_gradients(network.gradients(windows, labels[text_indices]))
        )
    return LanguageIdentifier(tuple(languages.tolist()), network)


def _extract_windows(
    text_bytes: RaggedArray, text_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Extract right-padded byte windows, shaped (position, window), at ``starts`` in the given texts."""
    positions = (
        text_bytes.offsets[text_indices] + starts + np.arange(WINDOW_BYTES)[:, None]
    )
    in_bounds = positions < text_bytes.offsets[text_indices + 1]
    return np.where(
        in_bounds, text_bytes.values.take(positions, mode="clip"), np.int16(PADDING)
    )


def _clip_gradients(gradients: ByteGru) -> list[np.ndarray]:
    norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
    return [gradient / max(norm, 1) for gradient in gradients]
