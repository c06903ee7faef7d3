"""A small bidirectional gated recurrent unit (GRU) network that labels every byte of a window (Cho et al., 2014).

With ``x`` the byte's embedding and ``h`` the previous hidden state::

    update, reset = logistic(2 * (W x + U h))
    candidate     = tanh(W' x + reset * (U' h))
    new state     = update * h + (1 - update) * candidate

The gates have no separate bias; the embedding learns a constant input that acts as one. The batch dimension is
the last axis and both directions are stacked, so each time step takes only a few large vectorized operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Adam's decay rates for the first and second moment estimates (beta1, beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99
MAX_GRADIENT_NORM = 1.0


class StepActivations(NamedTuple):
    """Activations of one time step in both directions. ``recalled`` is the candidate's recurrent term, ``U' h``."""

    state: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


class GruNetwork(NamedTuple):
    """Network weights. Gradients use the same structure."""

    embedding: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_labels: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> GruNetwork:
        """Create a randomly initialized network."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / shape[-1] ** 0.5, shape).astype(np.float32)

        embedding = init_weights(256, embedding_dim)
        embedding[:, 0] = 1
        layers = (
            init_weights(2, 3 * hidden_size, embedding_dim),
            init_weights(2, 3 * hidden_size, hidden_size),
            init_weights(2, num_labels, hidden_size),
        )
        return cls(embedding, *layers, np.zeros((num_labels, 1), np.float32))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes of shape (position, window) to probabilities of shape (position, label, window)."""
        return self._classify(
            step.state for step in self._steps(self._both_ways(windows))
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> GruNetwork:
        """Backpropagate the mean cross-entropy through time, using each window's label at all of its positions."""
        input_ids = self._both_ways(windows)
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(input_ids))
        )
        update, reset = np.split(gates, 2, axis=2)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_logits = self._classify(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits /= windows.size

        # Partial derivatives of the new state with respect to the pre-activations of the candidate and both gates.
        candidate_deriv = (1 - update) * (1 - candidates**2)
        update_deriv = 2 * (prev_states - candidates) * update * (1 - update)
        reset_deriv = 2 * candidate_deriv * hidden_proj * reset * (1 - reset)
        d_recurrent = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
        )
        d_recurrent_flat = d_recurrent.reshape(len(input_ids), 2, -1, len(labels))
        d_states = self.outputs.mT @ self._both_ways(d_logits)
        d_carry = np.zeros_like(d_states[0])
        for position in reversed(range(len(input_ids))):
            d_states[position] += d_carry
            d_recurrent[position] *= d_states[position][:, None]
            d_carry = (
                d_states[position] * update[position]
                + self.recurrent.mT @ d_recurrent_flat[position]
            )
        d_inputs = np.concatenate(
            [d_recurrent_flat[:, :, : gates.shape[2]], d_states * candidate_deriv],
            axis=2,
        )

        d_embedded = np.moveaxis(self.inputs.mT @ d_inputs, 2, 0)
        d_embedding_columns = [
            np.bincount(input_ids.ravel(), column.ravel(), minlength=256)
            for column in d_embedded
        ]
        return GruNetwork(
            np.stack(d_embedding_columns, axis=1).astype(self.embedding.dtype),
            (d_inputs @ self.embedding.take(input_ids, axis=0)).sum(axis=0),
            (d_recurrent_flat @ prev_states.mT).sum(axis=0),
            (self._both_ways(d_logits) @ states.mT).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> GruNetwork:
        """Return a copy trained with one Adam step per learning rate, each on the next (windows, labels) batch."""
        network = GruNetwork(*(weights.copy() for weights in self))
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (learning_rate, (windows, labels)) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            gradients = network.gradients(windows, labels)
            grad_norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            step_size = (
                learning_rate * (1 - SQUARE_DECAY**step) ** 0.5 / (1 - MEAN_DECAY**step)
            )
            for weights, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments
            ):
                gradient /= max(1.0, grad_norm / MAX_GRADIENT_NORM)
                first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    @staticmethod
    def _both_ways(sequence: np.ndarray) -> np.ndarray:
        return np.stack([sequence, sequence[::-1]], axis=1)

    def _steps(self, input_ids: np.ndarray) -> Iterator[StepActivations]:
        hidden_size = self.recurrent.shape[2]
        state = np.zeros((2, hidden_size, input_ids.shape[2]), self.recurrent.dtype)
        for step_ids in input_ids:
            input_proj = self.inputs @ self.embedding.take(step_ids, axis=0).mT
            hidden_proj = self.recurrent @ state
            gates = input_proj[:, : 2 * hidden_size]
            candidate = input_proj[:, 2 * hidden_size :]
            gates += hidden_proj[:, : 2 * hidden_size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[:, hidden_size:] * hidden_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[:, :hidden_size]
            state += candidate
            yield StepActivations(
                state, gates, candidate, hidden_proj[:, 2 * hidden_size :]
            )

    def _classify(self, states: Iterable[np.ndarray]) -> np.ndarray:
        directional_logits = np.stack([self.outputs @ state for state in states])
        scores = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores
