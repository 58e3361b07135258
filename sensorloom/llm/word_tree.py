"""A hierarchy of word classes with one leaf per word in the corpus vocabulary.

Words with equal counts are packed into blocks of ``WIDTH ** n``. Each block is a perfect subtree,
so its structure is implicit. The blocks are the leaves of a Huffman tree, which places frequent
words near the root. Storage therefore scales with the number of distinct counts rather than with
vocabulary size.

A leaf is identified by its path, encoded as an integer: the child indices are base-:data:`WIDTH`
digits, least significant first, with a sentinel 1 as the most significant digit.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from sensorloom.llm.arrays import lengths_to_offsets

CHOICE_BITS = 4
WIDTH = 1 << CHOICE_BITS

# The first two blocks are single leaves, reserved for end-of-text and out-of-vocabulary words.
_END, _UNSEEN, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class WordTree:
    """A Huffman tree over word blocks, with distinct word ``counts`` and block weights (``masses``).

    Each class (internal node) has a row in ``priors`` with the unconditional log-probabilities of
    its children, and a row in ``subclasses`` with their class ids. Class 0 represents every class
    inside a block, and the last class is the root.
    """

    counts: np.ndarray
    count_starts: np.ndarray
    masses: np.ndarray
    block_starts: np.ndarray
    block_paths: np.ndarray
    block_steps: np.ndarray
    priors: np.ndarray
    subclasses: np.ndarray

    @classmethod
    def of_counts(cls, words_by_count: Mapping[int, int], n_texts: int) -> WordTree:
        """Build the tree from a mapping of each count to the number of words with that count."""
        counts = sorted(words_by_count)
        block_sizes = [1, 1]
        block_weights = [max(n_texts, 1), 1]
        for count in counts:
            remaining = words_by_count[count]
            while remaining:
                block_sizes.append(
                    WIDTH ** ((remaining.bit_length() - 1) // CHOICE_BITS)
                )
                block_weights.append(block_sizes[-1] * count)
                remaining -= block_sizes[-1]

        classes, node_weights = _huffman_classes(block_weights)
        priors = np.full((len(classes) + 1, WIDTH), -np.inf, np.float32)
        priors[0] = -np.log(WIDTH)
        subclasses = np.zeros(priors.shape, np.int64)
        paths = [0] * len(node_weights)
        strides = [1] * len(node_weights)
        for class_id in range(len(classes), 0, -1):
            node = len(block_weights) + class_id - 1
            for child_index, child in enumerate(classes[class_id - 1]):
                priors[class_id, child_index] = np.log(
                    node_weights[child] / node_weights[node]
                )
                subclasses[class_id, child_index] = max(
                    child - len(block_weights) + 1, 0
                )
                paths[child] = paths[node] + child_index * strides[node]
                strides[child] = strides[node] * WIDTH
        block_paths = [
            path + size * stride
            for path, size, stride in zip(paths, block_sizes, strides)
        ]
        return cls(
            counts=np.array(counts, np.int64),
            count_starts=_FIRST_WORD
            + lengths_to_offsets(np.int64([words_by_count[n] for n in counts])),
            masses=np.array(block_weights, np.int64),
            block_starts=lengths_to_offsets(np.array(block_sizes, np.int64)),
            block_paths=np.array(block_paths, np.int64),
            block_steps=np.array(strides[: len(block_weights)], np.int64),
            priors=priors,
            subclasses=subclasses,
        )

    @property
    def end_path(self) -> int:
        """The path of the end-of-text leaf."""
        return int(self.block_paths[_END])

    @property
    def unseen_path(self) -> int:
        """The path of the out-of-vocabulary leaf."""
        return int(self.block_paths[_UNSEEN])

    def paths(self, counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return leaf paths given each word's count and its rank among words with that count."""
        leaves = self.count_starts[np.searchsorted(self.counts, counts)] + ranks
        return self.paths_in_order(leaves - _FIRST_WORD)

    def paths_in_order(self, ranks: np.ndarray) -> np.ndarray:
        """Return leaf paths given each word's rank in the vocabulary by ascending count."""
        leaves = _FIRST_WORD + ranks
        blocks = np.searchsorted(self.block_starts, leaves, "right") - 1
        offsets_in_block = leaves - self.block_starts[blocks]
        return self.block_paths[blocks] + offsets_in_block * self.block_steps[blocks]


def _huffman_classes(block_weights: list[int]) -> tuple[list[list[int]], list[int]]:
    """Return the children of each Huffman class and all node weights (blocks, then classes)."""
    heap = sorted((weight, node) for node, weight in enumerate(block_weights))
    classes, node_weights = [], list(block_weights)
    while len(heap) > 1:
        # Only the first (lowest-weight) class may have fewer than WIDTH children.
        children = [
            heapq.heappop(heap)[1] for _ in range(2 + (len(heap) - 2) % (WIDTH - 1))
        ]
        classes.append(children)
        node_weights.append(sum(node_weights[child] for child in children))
        heapq.heappush(heap, (node_weights[-1], len(node_weights) - 1))
    return classes, node_weights
