"""A bidirectional GRU for byte-level sequence labelling.

The cell follows Cho et al. (2014), but replaces tanh with softsign, ``x / (1 + |x|)``, and the
sigmoid with a rescaled softsign, which has a similar shape and is much cheaper to compute. Inputs
are byte matrices of shape (time, batch).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Right-padding token. Its weights stay zero, so the backward hidden state is zero until it reaches
# the last real byte and padding does not affect any label.
PAD = 256
SYMBOLS = PAD + 1

UPDATE, RESET, CANDIDATE = range(3)


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


class ByteGru:
    """A byte-level GRU that computes both directions together, stacked on an axis of length two."""

    def __init__(self, classes: int, hidden: int, random: np.random.Generator):
        def init_normal(std: float, *shape: int) -> np.ndarray:
            return random.normal(0, std, shape).astype(np.float32)

        self.weights = {
            "inputs": init_normal(0.5, 3, 2 * SYMBOLS, hidden),
            "recurrent": init_normal(hidden**-0.5, 3, 2, hidden, hidden),
            "output": init_normal(hidden**-0.5, 2, classes, hidden),
            "bias": np.zeros((classes, 1, 1), np.float32),
        }
        # Bias the update gates towards retaining the hidden state from the start of training.
        self.weights["inputs"][UPDATE] += 1.5
        self.weights["inputs"][:, PAD::SYMBOLS] = 0

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (class, time, batch), with 0 at padded positions."""
        return self._classify(self._run(self._both_ways(symbols)), symbols)

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute mean per-byte cross-entropy and its gradients by backpropagation through time."""
        input_ids, cache = self._both_ways(symbols), []
        states = self._run(input_ids, cache)
        valid_mask = symbols != PAD
        timesteps = np.arange(len(labels))
        d_logits = self._classify(states, symbols)
        loss = -np.log(d_logits[labels, :, timesteps].T[valid_mask] + 1e-30).mean()
        d_logits[labels, :, timesteps] -= valid_mask.T
        d_logits /= valid_mask.sum()

        d_outputs = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_hidden = (d_outputs.swapaxes(1, 2) @ self.weights["output"]).reshape(
            states.shape
        )
        recurrent = self.weights["recurrent"]
        d_recurrent = np.zeros_like(recurrent)
        d_state = np.zeros_like(states[:, 0])
        d_preact = np.empty((3, len(input_ids), *d_state.shape), states.dtype)
        for t in reversed(range(len(input_ids))):
            prev_state, gates, h_proj, candidate = cache[t]
            d_state += d_hidden[:, t]
            d_step = d_preact[:, t]
            d_step[CANDIDATE] = (
                d_state * (1 - gates[UPDATE]) * (1 - np.abs(candidate)) ** 2
            )
            d_step[UPDATE] = d_state * (prev_state - candidate)
            d_step[RESET] = d_step[CANDIDATE] * h_proj
            d_step[:CANDIDATE] *= 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            d_h_proj = d_step.copy()
            d_h_proj[CANDIDATE] *= gates[RESET]
            d_recurrent += prev_state.swapaxes(1, 2) @ d_h_proj
            d_state = d_state * gates[UPDATE] + (
                d_h_proj @ recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        d_inputs = np.empty_like(self.weights["inputs"])
        for gate, unit in np.ndindex(3, d_state.shape[-1]):
            byte_gradients = d_preact[gate, ..., unit].ravel()
            d_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), byte_gradients, 2 * SYMBOLS
            )
        d_inputs[:, PAD::SYMBOLS] = 0
        return float(loss), {
            "inputs": d_inputs,
            "recurrent": d_recurrent,
            "output": d_outputs @ states.reshape(2, -1, states.shape[-1]),
            "bias": d_logits.sum(axis=(1, 2), keepdims=True),
        }

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float,
    ) -> None:
        """Train with Adam on (symbols, labels) batches, decaying ``lr`` linearly to zero."""
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, steps + 1):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*next_batch())[1].items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )

    @staticmethod
    def _both_ways(symbols: np.ndarray) -> np.ndarray:
        """Return embedding indices for both directions, with shape (time, direction, batch)."""
        return np.stack([symbols, symbols[::-1] + SYMBOLS], axis=1).astype(np.intp)

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states of shape (direction, time, batch, hidden).

        The backward direction is in reverse time order. If ``cache`` is given, the activations
        needed for backpropagation are appended to it.
        """
        embeddings = self.weights["inputs"]
        recurrent = self.weights["recurrent"]
        state = np.zeros((*input_ids.shape[1:], embeddings.shape[-1]), embeddings.dtype)
        states = np.empty((2, len(input_ids), *state.shape[1:]), embeddings.dtype)
        for t, step_ids in enumerate(input_ids):
            preact = embeddings.take(step_ids, axis=1)
            h_proj = state @ recurrent
            preact[:CANDIDATE] += h_proj[:CANDIDATE]
            gates = _softsign(preact[:CANDIDATE])
            gates *= 0.5
            gates += 0.5
            preact[CANDIDATE] += gates[RESET] * h_proj[CANDIDATE]
            candidate = _softsign(preact[CANDIDATE])
            if cache is not None:
                cache.append((state, gates, h_proj[CANDIDATE], candidate))
            state = state - candidate
            state *= gates[UPDATE]
            state += candidate
            states[:, t] = state
        return states

    def _classify(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_states = states.reshape(2, -1, states.shape[-1]).swapaxes(1, 2)
        forward, backward = (self.weights["output"] @ flat_states).reshape(
            2, -1, *symbols.shape
        )
        scores = forward + backward[:, ::-1]
        scores += self.weights["bias"]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD) / scores.sum(axis=0)
        return scores
