"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a text.

Batches are integer arrays of byte values with shape (time, sequence), right-padded by ``PADDING``.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

PADDING = 256

_UPDATE, _RESET, _PROPOSAL = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class BiGru(NamedTuple):
    """Bidirectional GRU weights. All arrays except the bias have a leading direction axis."""

    inputs: np.ndarray  # shape: (direction, gate, symbol, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)

    @classmethod
    def random(cls, labels: int, units: int, rng: np.random.Generator) -> Self:
        """Initialize random weights. Padding zeroes the update gate, preserving hidden state."""
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
        inputs[:, _UPDATE] -= 1
        inputs[:, _UPDATE, PADDING] = -1000
        recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units))
        outputs = rng.normal(0, 1 / units**0.5, (2, labels, units))
        weights = inputs, recurrent, outputs, np.zeros((labels, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def _step(self, direction: int, symbols: np.ndarray, state: np.ndarray):
        """Return the next state, the gate activations, and the candidate's recurrent projection."""
        projection = state @ self.recurrent[direction]
        gates = self.inputs[direction].take(symbols, axis=1)
        sigmoid_gates = gates[:_PROPOSAL]
        candidate = gates[_PROPOSAL]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
        sigmoid_gates += projection[:_PROPOSAL]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * projection[_PROPOSAL]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[_UPDATE]
        next_state += state
        return next_state, gates, projection[_PROPOSAL]

    def predict(
        self, batch: np.ndarray, caches: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return probabilities of shape (time, label, sequence).

        If given, ``caches`` stores each step's activations per direction for backpropagation.
        """
        seq_len, batch_size = batch.shape
        scores = np.tile(self.bias, (seq_len, 1, batch_size))
        for direction, order in enumerate(_DIRECTIONS):
            state = np.zeros((batch_size, self.inputs.shape[-1]), self.inputs.dtype)
            for symbols, logits in zip(batch[order], scores[order]):
                next_state, gates, projection = self._step(direction, symbols, state)
                if caches:
                    caches[direction].append((state, next_state, gates, projection))
                logits += self.outputs[direction] @ next_state.T
                state = next_state
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradient(self, batch: np.ndarray, labels: np.ndarray) -> Self:
        """Return mean cross-entropy gradients by backpropagation through time, masking padding."""
        caches = [], []
        d_logits = self.predict(batch, caches)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = batch != PADDING
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        grads = self._make(map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
        for direction, order in enumerate(_DIRECTIONS):
            recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
            d_state, d_inputs = 0, []
            for d_output, activations in zip(
                d_logits[order][::-1], reversed(caches[direction])
            ):
                state, next_state, (update, reset, candidate), projection = activations
                grads.outputs[direction] += d_output @ next_state
                d_state = d_state + d_output.T @ self.outputs[direction]
                d_candidate = d_state * update * (1 - candidate * candidate)
                d_update = d_state * (candidate - state) * 2 * update * (1 - update)
                d_reset = d_candidate * projection * 2 * reset * (1 - reset)
                d_inputs.append((d_update, d_reset, d_candidate))
                d_projection = np.array([d_update, d_reset, d_candidate * reset])
                grads.recurrent[direction] += state.T @ d_projection
                d_state = d_state * (1 - update) + (
                    d_projection @ recurrent_transposed
                ).sum(axis=0)
            symbols, inverse = np.unique(batch[order][::-1], return_inverse=True)
            one_hot = np.eye(len(symbols), dtype=d_logits.dtype)[inverse.ravel()]
            grads.inputs[direction][:, symbols] = one_hot.T @ np.concatenate(
                d_inputs, axis=1
            )
        return grads

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: np.ndarray,
    ) -> None:
        """Update weights in place with one Adam step (Kingma and Ba, 2015) per learning rate."""
        first_moments = [np.zeros_like(weights) for weights in self]
        second_moments = [np.zeros_like(weights) for weights in self]
        for step, (lr, (batch, labels)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            grads = self.gradient(batch, labels)
            clip_divisor = max(
                1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5
            )
            step_size = lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for weights, grad, m, v in zip(self, grads, first_moments, second_moments):
                m += 0.1 * (grad / clip_divisor - m)
                v += 0.01 * ((grad / clip_divisor) ** 2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
