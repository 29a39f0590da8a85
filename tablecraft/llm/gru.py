"""A small NumPy GRU language model with a class-factored softmax.

A stream is the concatenated symbols of complete texts, each terminated by ``END``. It is split into a batch of
sequences that are processed in parallel, one window of time steps at a time. The hidden state carries over between
windows and is reset only by ``END``. Activations have the batch as their last axis, so each gate is contiguous
in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

END = 0
BPTT_STEPS = 16

_MAX_TRAINING_BATCH_SIZE = 512
_MIN_UPDATES = 96
_SCORING_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class Architecture:
    """The hidden size and the boundaries of the softmax classes, each of which is a contiguous range of symbols."""

    hidden: int
    class_borders: np.ndarray

    @classmethod
    def for_frequencies(cls, frequencies: np.ndarray, hidden_size: int) -> Architecture:
        """Split the vocabulary into about sqrt(vocabulary size) classes, with smaller classes for frequent symbols."""
        cumulative = np.cumsum(np.sqrt(frequencies))
        boundaries = np.searchsorted(
            cumulative,
            np.linspace(0, cumulative[-1], math.isqrt(len(cumulative)), endpoint=False),
        )
        return cls(hidden_size, np.unique([0, *boundaries, len(cumulative)]))

    def shapes(self) -> dict[str, tuple[int, int]]:
        hidden_size = self.hidden
        vocab_size = int(self.class_borders[-1])
        n_classes = len(self.class_borders) - 1
        return {
            "embedding": (vocab_size, hidden_size),
            "input": (3 * hidden_size, hidden_size),
            "recurrent": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            "classes": (n_classes, hidden_size),
            "class_bias": (n_classes, 1),
            "symbols": (vocab_size, hidden_size),
            "symbol_bias": (vocab_size, 1),
        }

    def views(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named matrix views into a flat weight or gradient vector."""
        shapes = self.shapes()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shapes[name])
                for name, part in zip(shapes, parts, strict=True)
            }
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return random weights, with the output layer initialized to predict the unigram frequencies."""
        size = sum(math.prod(shape) for shape in self.shapes().values())
        flat_weights = (
            np.random.default_rng(seed)
            .normal(0, self.hidden**-0.5, size)
            .astype(np.float32)
        )
        weights = self.views(flat_weights)
        weights.classes[:] = weights.symbols[:] = weights.gate_bias[:] = 0
        # Spread the update gate biases so that units start with a range of short to long timescales.
        weights.gate_bias[: self.hidden, 0] = np.linspace(-1, 3, self.hidden)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(frequencies, self.class_borders[:-1])
        )
        weights.symbol_bias[:, 0] = np.log(frequencies)
        return flat_weights


class Network:
    """Forward and backward passes for an architecture and a flat weight vector."""

    def __init__(self, architecture: Architecture, flat_weights: np.ndarray):
        self.architecture = architecture
        self.flat = flat_weights.copy()
        self._weights = architecture.views(self.flat)
        class_sizes = np.diff(architecture.class_borders)
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.architecture.hidden, batch_size), self.flat.dtype)

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol, given all preceding symbols in its text.

        The stream is split into sequences only at text boundaries.
        """
        text_starts = np.append(0, np.flatnonzero(stream == END) + 1)
        even_splits = np.linspace(0, len(stream), _SCORING_BATCH_SIZE // BPTT_STEPS + 1)
        splits = np.unique(text_starts[np.searchsorted(text_starts, even_splits)])
        positions, ends = splits[:-1], splits[1:]
        state = self.blank_state(len(positions))
        log_probs = np.empty(len(stream), self.flat.dtype)
        while len(positions):
            steps = min(_SCORING_BATCH_SIZE // len(positions), (ends - positions).max())
            window = positions + np.arange(steps)[:, None]
            hidden, _ = self._unroll(stream.take(window - 1, mode="wrap"), state)
            in_bounds = window < ends
            log_probs[window[in_bounds]] = self._predict(
                hidden, stream.take(window, mode="wrap")
            )[in_bounds.ravel()]
            is_active = positions + steps < ends
            positions = positions[is_active] + steps
            ends = ends[is_active]
            state = hidden[:, -1, is_active]
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss, truncated at the window start, and the final hidden state."""
        flat_gradient = np.zeros_like(self.flat)
        weights = self._weights
        gradient = self.architecture.views(flat_gradient)
        hidden, cache = self._unroll(inputs, state)
        last_state = hidden[:, -1].copy()
        self._predict(hidden, targets, gradient)
        d_state = np.zeros_like(state)
        d_embedded = np.empty_like(hidden)
        for step, (
            embedded,
            state_mask,
            prev_state,
            update,
            reset,
            recurrent_term,
            candidate,
        ) in reversed(list(enumerate(cache))):
            d_state += hidden[:, step]
            d_candidate = d_state * (1 - update)
            d_update = d_candidate * (prev_state - candidate) * update
            d_candidate *= 1 - candidate * candidate
            d_recurrent_term = d_candidate * reset
            d_gates = np.concatenate(
                [d_update, d_recurrent_term * recurrent_term * (1 - reset), d_candidate]
            )
            gradient.input += d_gates @ embedded
            gradient.gate_bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[:, step] = weights.input.T @ d_gates
            d_gates[2 * len(state) :] = d_recurrent_term
            gradient.recurrent += d_gates @ prev_state.T
            d_state = (d_state * update + weights.recurrent.T @ d_gates) * state_mask
        symbols = inputs.ravel().astype(np.intp)
        for dimension, d_values in enumerate(d_embedded):
            gradient.embedding[:, dimension] = np.bincount(
                symbols, d_values.ravel(), len(gradient.embedding)
            )
        return flat_gradient / targets.size, last_state

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass over a window and return each step's hidden state and cached activations."""
        weights, hidden_size = self._weights, len(state)
        hidden = np.empty((hidden_size, *inputs.shape), state.dtype)
        cache = []
        embedded = weights.embedding.take(inputs, axis=0)
        state_mask = (inputs != END).astype(state.dtype)
        all_gates = weights.input @ embedded.transpose(0, 2, 1)
        all_gates += weights.gate_bias
        for step, gates in enumerate(all_gates):
            prev_state = state * state_mask[step]
            recurrent = weights.recurrent @ prev_state
            sigmoid_gates = gates[: 2 * hidden_size]
            candidate = gates[2 * hidden_size :]
            recurrent_term = recurrent[2 * hidden_size :]
            sigmoid_gates += recurrent[: 2 * hidden_size]
            _sigmoid_in_place(sigmoid_gates)
            update = sigmoid_gates[:hidden_size]
            reset = sigmoid_gates[hidden_size:]
            candidate += reset * recurrent_term
            np.tanh(candidate, out=candidate)
            hidden[:, step] = state = candidate + update * (prev_state - candidate)
            cache.append(
                (
                    embedded[step],
                    state_mask[step],
                    prev_state,
                    update,
                    reset,
                    recurrent_term,
                    candidate,
                )
            )
        return hidden, cache

    def _predict(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        gradient: SimpleNamespace | None = None,
    ) -> np.ndarray:
        """Return log P(class) + log P(symbol | class) for each target, normalizing only within the target's class.

        If ``gradient`` is given, also write the output layer's gradients to it and overwrite ``hidden`` with the
        gradient with respect to the hidden states.
        """
        hidden = hidden.reshape(len(hidden), -1)
        targets = targets.ravel()
        classes = self._class_of[targets]
        boundaries = self.architecture.class_borders
        order = np.argsort(classes, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        sorted_hidden = hidden.take(order, axis=1)
        local_targets = (targets - boundaries[classes])[order]
        symbol_log_probs = np.empty(len(order), hidden.dtype)
        splits = np.searchsorted(classes[order], np.arange(len(boundaries))).tolist()
        for rows, (start, end) in zip(
            pairwise(boundaries.tolist()), pairwise(splits), strict=True
        ):
            if start < end:
                layer = ("symbols", "symbol_bias", slice(*rows))
                symbol_log_probs[start:end] = self._softmax(
                    layer,
                    sorted_hidden[:, start:end],
                    local_targets[start:end],
                    gradient,
                )
        class_log_probs = self._softmax(
            ("classes", "class_bias", slice(None)), hidden, classes, gradient
        )
        if gradient:
            hidden += sorted_hidden.take(inverse_order, axis=1)
        return class_log_probs + symbol_log_probs[inverse_order]

    def _softmax(
        self,
        layer: tuple[str, str, slice],
        hidden: np.ndarray,
        targets: np.ndarray,
        gradient: SimpleNamespace | None,
    ) -> np.ndarray:
        """Compute one log-softmax term of :meth:`_predict` over a row slice of the named weight matrix and bias."""
        weight_name, bias_name, rows = layer
        weights = getattr(self._weights, weight_name)[rows]
        scores = weights @ hidden
        scores += getattr(self._weights, bias_name)[rows]
        scores -= scores.max(axis=0)
        target_indices = targets * np.intp(len(targets)) + np.arange(len(targets))
        target_scores = scores.take(target_indices)
        sum_exp = np.exp(scores, out=scores).sum(axis=0)
        if gradient:
            scores *= 1 / sum_exp
            scores.ravel()[target_indices] -= 1
            getattr(gradient, weight_name)[rows] = scores @ hidden.T
            getattr(gradient, bias_name)[rows, 0] = scores.sum(axis=1)
            hidden[:] = weights.T @ scores
        return target_scores - np.log(sum_exp)


class Trainer:
    """Trains a network using truncated backpropagation through time, with one Adam step per window."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.flat)), np.float32)
        self._steps = 0

    def learn(self, stream: np.ndarray) -> None:
        """Train for one pass over a stream. Short streams use a smaller batch size so they still get enough updates."""
        batch_size = min(
            _MAX_TRAINING_BATCH_SIZE, len(stream) // (BPTT_STEPS * _MIN_UPDATES) + 1
        )
        shape = (batch_size, -(-len(stream) // batch_size))
        inputs, targets = (
            np.resize(symbols, shape).T.copy()
            for symbols in (np.roll(stream, 1), stream)
        )
        state = self.network.blank_state(batch_size)
        for start in range(0, len(inputs), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._step(
                gradient,
                self._learning_rate * (batch_size / _MAX_TRAINING_BATCH_SIZE) ** 0.25,
            )

    def _step(self, gradient: np.ndarray, step_size: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.network.flat -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
