"""A hashed maximum-entropy model for next-word prediction.

It follows Mikolov et al., "Strategies for training large scale neural network language models"
(2011). A hierarchical softmax chooses among :data:`WIDTH` classes, then among their subclasses,
down to the word (:mod:`sensorloom.llm.word_tree`). Each context feature is built from whole words
and hashed, together with the class chosen so far, to the row of a weight table that scores the
next choice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sensorloom.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from sensorloom.llm.word_tree import CHOICE_BITS, WIDTH, WordTree
from sensorloom.llm.words import Words

# The end-of-text token uses the hash of the empty word, which never occurs in a text.
END_HASH = np.uint64(0)

# A row's learning rate is RATE / (PRIOR_VISITS + visits so far + BATCH_DAMPING * visits in this
# batch). This keeps rare features small and stops frequent ones from overshooting or oscillating.
RATE = 24.0
PRIOR_VISITS = 120.0
BATCH_DAMPING = 12.0
BATCH_TOKENS = 4096

# Like a vocabulary, the weight table grows with the square root of the number of tokens.
ROWS_PER_ROOT, MIN_TABLE_BITS = 32, 16

Template = tuple[int, ...]

# A row of weights viewed as a single element, the size of one CPU cache line.
_ROW_DTYPE = np.dtype((np.void, WIDTH * np.float32().itemsize))
# Number of scattered rows that stay in the cache between the prefetch and the copy.
_GATHER_CHUNK_ROWS = 1024


def table_bits_for(n_tokens: int, n_templates: int) -> int:
    """Return log2 of the number of weight table rows to use for a corpus."""
    return max(
        (n_templates * ROWS_PER_ROOT * math.isqrt(n_tokens)).bit_length(),
        MIN_TABLE_BITS,
    )


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts: their ``hashes`` as context, and their ``paths`` as targets."""

    hashes: RaggedArray
    paths: np.ndarray


class _Level(NamedTuple):
    """Forward pass results for the tokens of a batch that branch at one depth of the tree.

    ``rows`` holds a weight row index per template and token. A token's branch probabilities are
    ``odds / totals``, and ``chosen`` is the flat index of its target branch.
    """

    places: np.ndarray
    rows: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


@dataclass
class MaxEnt:
    """The class tree, feature ``templates`` (lookback offsets), learned weights and visit counts."""

    tree: WordTree
    templates: tuple[Template, ...]
    weights: np.ndarray
    visits: np.ndarray

    def __post_init__(self) -> None:
        """Give each model its own cache-aligned copy of the weights."""
        self.weights = _align_weights(self.weights)
        # An unpickled array has only a copy of numpy's dtype, which makes np.add.at far slower.
        self.visits = self.visits.view(np.float64)

    def __reduce__(self) -> tuple:
        """Unpickle through the constructor, so that the weights are aligned in workers too."""
        return MaxEnt, (self.tree, self.templates, self.weights, self.visits)

    @classmethod
    def untrained(
        cls, tree: WordTree, templates: tuple[Template, ...], table_bits: int
    ) -> MaxEnt:
        """Create a zero-weight model, where each word's probability is proportional to its count."""
        n_rows = 1 << table_bits
        return cls(
            tree, templates, np.zeros((n_rows, WIDTH), np.float32), np.zeros(n_rows)
        )

    def tokens(self, words: Words, paths: np.ndarray) -> Tokens:
        """Build tokens from words and their leaf ``paths``, appending end-of-text to each text."""
        ends = words.offsets[1:]
        offsets = words.offsets + np.arange(len(words.offsets))
        hashes = np.insert(words.hashes().values, ends, END_HASH)
        return Tokens(
            RaggedArray(hashes, offsets), np.insert(paths, ends, self.tree.end_path)
        )

    def log10_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each token, given the preceding tokens in its text."""
        log_probs = np.zeros(len(tokens.paths))
        for level in self._levels(tokens):
            probs = level.odds.take(level.chosen) / level.totals[:, 0]
            np.add.at(log_probs, level.places, np.log10(probs).astype(np.float64))
        return log_probs

    def learn(self, tokens: Tokens) -> None:
        """Take a gradient step for each batch of tokens, updating only the rows it uses."""
        for _, rows, exp_logits, totals, targets in self._levels(tokens):
            grads = np.divide(exp_logits, totals, out=exp_logits)
            np.subtract.at(grads.reshape(-1), targets, np.float32(1))
            old_visits = self.visits[rows]
            np.add.at(self.visits, rows.ravel(), 1.0)
            batch_visits = self.visits[rows] - old_visits
            steps = -RATE / (
                PRIOR_VISITS + old_visits + BATCH_DAMPING * batch_visits
            ).astype(np.float32)

            # Most rows are used once and are written back whole; only the rest need a scatter-add.
            repeated = np.flatnonzero(batch_visits > 1)
            repeated_updates = _scale_rows(
                grads.take(repeated, axis=0, mode="wrap"), steps.take(repeated)
            )
            for feature_rows, feature_steps, is_unique in zip(
                rows, steps, batch_visits == 1
            ):
                (unique,) = is_unique.nonzero()
                unique_updates = _scale_rows(
                    grads.take(unique, axis=0), feature_steps[unique]
                )
                _add_distinct_rows(self.weights, feature_rows[unique], unique_updates)
            _add_rows(self.weights, rows.take(repeated), repeated_updates)

    def shrink(self) -> None:
        """Apply James-Stein shrinkage, scaling each row down by the fraction attributable to noise.

        Most features are rare, and their updates add up to a random walk with no predictive value.
        """
        noise = self.visits * (RATE / (PRIOR_VISITS + self.visits)) ** 2
        sq_norms = np.einsum("rc,rc->r", self.weights, self.weights)
        noise_fraction = np.divide(
            noise, sq_norms, out=np.ones_like(sq_norms), where=sq_norms > noise
        )
        self.weights *= 1 - noise_fraction[:, None]

    def _levels(self, tokens: Tokens) -> Iterator[_Level]:
        """Yield each batch's levels from the root down. Each level overwrites the previous buffers."""
        positions = tokens.hashes.positions()
        ones = np.ones((WIDTH, WIDTH), np.float32)
        shift = np.uint64(65 - len(self.weights).bit_length())
        buffer = _allocate_aligned_rows(2 * BATCH_TOKENS)
        for start in range(0, len(positions), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            contexts = self._contexts(tokens.hashes.values, start, positions[batch])
            paths = tokens.paths[batch]
            token_indices = np.arange(start, start + len(paths))
            classes = np.full(len(paths), len(self.tree.priors) - 1)
            while len(paths):
                choices = paths & (WIDTH - 1)
                paths = paths >> CHOICE_BITS
                rows = (contexts >> shift).view(np.int64)
                scratch = buffer[: 2 * len(paths)].reshape(2, len(paths), WIDTH)
                logits = self.tree.priors.take(
                    classes, axis=0, out=scratch[0], mode="clip"
                )
                for feature_rows in rows:
                    for chunk, weights in _gather_weights(self.weights, feature_rows):
                        logits[chunk] += weights
                if logits.min() < -40 or logits.max() > 40:
                    logits.clip(-40, 40, out=logits)
                exp_logits = np.exp(logits, out=logits)
                totals = np.matmul(exp_logits, ones, out=scratch[1])
                targets = choices + np.arange(0, exp_logits.size, WIDTH)
                yield _Level(token_indices, rows, exp_logits, totals, targets)

                (active,) = (paths > 1).nonzero()
                token_indices = token_indices[active]
                paths = paths[active]
                choices = choices[active]
                classes = self.tree.subclasses.take(classes[active] * WIDTH + choices)
                contexts = contexts.take(active, axis=1, mode="clip")
                contexts += choices.view(np.uint64)
                contexts *= GOLDEN_GAMMA

    def _contexts(
        self, hashes: np.ndarray, start: int, positions: np.ndarray
    ) -> np.ndarray:
        """Return a context hash per template and token, left-padding each text with END_HASH."""
        token_indices = np.arange(start, start + len(positions))
        hashes_by_lag = {
            lag: np.where(
                positions < lag, END_HASH, hashes.take(token_indices - lag, mode="clip")
            )
            for lag in set().union(*self.templates)
        }
        contexts = np.empty((len(self.templates), len(token_indices)), np.uint64)
        for index, (context, template) in enumerate(zip(contexts, self.templates)):
            context.fill(index + 1)
            for lag in template:
                context *= GOLDEN_GAMMA
                context += hashes_by_lag[lag]
        return mix64(contexts)


def _allocate_aligned_rows(n_rows: int) -> np.ndarray:
    """Allocate rows aligned to cache lines. With numpy's default alignment, each would span two."""
    buffer = np.empty((n_rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
    return np.ndarray(
        (n_rows, WIDTH), np.float32, buffer, -buffer.ctypes.data % _ROW_DTYPE.itemsize
    )


def _align_weights(weights: np.ndarray) -> np.ndarray:
    aligned = _allocate_aligned_rows(len(weights))
    aligned[:] = weights
    return aligned


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor in place. Broadcasting along rows this short would be slower."""
    rows *= factors.repeat(WIDTH).reshape(-1, WIDTH)
    return rows


def _gather_weights(
    weights: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice for each chunk of ``rows``, with a copy of the corresponding weights."""
    first_column = weights[:, 0]
    for start in range(0, len(rows), _GATHER_CHUNK_ROWS):
        chunk = slice(start, start + _GATHER_CHUNK_ROWS)
        # Prefetch: reading one element of every row first lets the CPU load many rows in parallel.
        _ = first_column[rows[chunk]]
        yield chunk, weights.take(rows[chunk], axis=0, mode="clip")


def _add_distinct_rows(
    weights: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Add ``updates`` to the given weight rows in place. Row indices must be unique."""
    table = weights.view(_ROW_DTYPE)[:, 0]
    for chunk, chunk_weights in _gather_weights(weights, rows):
        chunk_weights += updates[chunk]
        table[rows[chunk]] = chunk_weights.view(_ROW_DTYPE)[:, 0]


def _add_rows(weights: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Scatter-add ``updates`` to the given weight rows in place. Row indices may repeat."""
    # Viewing the weights as complex numbers adds two of them in one operation.
    pairs = weights.view(np.complex64).reshape(-1)
    row_offsets = rows * (WIDTH // 2)
    for pair_index, pair_updates in enumerate(updates.view(np.complex64).T):
        np.add.at(pairs[pair_index:], row_offsets, pair_updates)
