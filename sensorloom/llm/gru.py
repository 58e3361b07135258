"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Arrays use the axis order (position, gate, direction, window, unit), omitting unused axes.
Each NumPy call is therefore vectorized over both directions and all windows in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sensorloom.llm.training import softmax

PADDING = 256
_NUM_SYMBOLS = PADDING + 1


class ByteGru(NamedTuple):
    """GRU weights. The gate order is update, reset, candidate; ``inputs`` includes the gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, units: int, num_labels: int, rng: np.random.Generator) -> ByteGru:
        """Initialize small random weights, biasing the update gates to retain the hidden state."""
        inputs = rng.normal(0, 0.3, (3, 2 * _NUM_SYMBOLS, units))
        inputs[0] -= np.linspace(0, 1.5, units)
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
        weights = inputs, recurrent, output, np.zeros((num_labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes of shape (position, window) to probabilities of shape (position, label, window)."""
        return self._read_out(self._run(_bidirectional_indices(windows), None))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute weight gradients using backpropagation through time.

        The loss is the mean cross-entropy over non-padding positions. ``labels`` holds one label
        per window.
        """
        symbols = _bidirectional_indices(windows)
        cache = []
        states = self._run(symbols, cache)
        valid_mask = windows != PADDING
        grad_logits = self._read_out(states)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (valid_mask / valid_mask.sum())[:, None]
        grad_logits_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_logits_by_direction.swapaxes(2, 3) @ self.output

        grad_inputs = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (update, reset, candidate), candidate_proj = cache[step]
            grad_state += grad_from_output[step]
            grad_gates = grad_inputs[step]
            grad_gates[2] = grad_state * update * (1 - candidate * candidate)
            grad_gates[1] = grad_gates[2] * candidate_proj * 2 * reset * (1 - reset)
            grad_gates[0] = (
                grad_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            grad_state_proj = np.stack(
                [grad_gates[0], grad_gates[1], grad_gates[2] * reset]
            )
            grad_recurrent += states[step].swapaxes(1, 2) @ grad_state_proj
            grad_state = grad_state * (1 - update) + (
                grad_state_proj @ recurrent_t
            ).sum(axis=0)

        return ByteGru(
            self._gather_by_symbol(symbols, grad_inputs),
            grad_recurrent,
            (grad_logits_by_direction @ states[1:]).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(self, symbols: np.ndarray, cache: list | None) -> np.ndarray:
        """Run the forward pass, returning the initial hidden state and the state after each step.

        The update and reset gates use the activation (1 + tanh x) / 2.
        """
        shape = len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[2]
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for state, next_state, step_symbols in zip(states, states[1:], symbols):
            gates = self.inputs.take(step_symbols, axis=1, mode="clip")
            state_proj = state @ self.recurrent
            update_reset, candidate = gates[:2], gates[2]
            update_reset += state_proj[:2]
            np.tanh(update_reset, out=update_reset)
            update_reset += 1
            update_reset *= 0.5
            candidate += np.multiply(gates[1], state_proj[2], out=next_state)
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if cache is not None:
                cache.append((gates, state_proj[2]))
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        logits = self.output @ states[1:].swapaxes(2, 3)
        return softmax(logits[:, 0] + logits[::-1, 1] + self.output_bias, axis=1)

    def _gather_by_symbol(
        self, symbols: np.ndarray, grad_inputs: np.ndarray
    ) -> np.ndarray:
        grad_embeddings = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, grad_embeddings.shape[2]):
            unit_grads = grad_inputs[:, gate, ..., unit].ravel()
            grad_embeddings[gate, :, unit] = np.bincount(
                symbols.ravel(), unit_grads, 2 * _NUM_SYMBOLS
            )
        return grad_embeddings


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices of shape (position, direction, window); directions use separate rows."""
    return np.stack([windows, windows[::-1] + _NUM_SYMBOLS], axis=1, dtype=np.intp)
