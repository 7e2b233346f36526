"""A character-level BiLSTM-CRF tagger, vectorised over batches of windows.

The batch (window) dimension is the last axis of every array, so each time step is one matrix product for both
directions and a few passes over contiguous rows.

Tags follow the BIO scheme: 0 is outside any span, and kind ``k`` has begin tag ``2k + 1`` and inside tag ``2k + 2``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.typing import ArrayLike

from closecast.llm.learning import Weights, descend

# The vocabulary is the ASCII characters, one symbol for all non-ASCII characters, and one for padding.
BEYOND_ASCII, PADDING = 128, 129

_EMBEDDING, _HIDDEN = 8, 12
_STATE_SLICE = slice(_EMBEDDING, _EMBEDDING + _HIDDEN)
_INPUT_GATE, _FORGET_GATE, _OUTPUT_GATE, _UPDATE = (
    slice(n * _HIDDEN, (n + 1) * _HIDDEN) for n in range(4)
)
_INVALID_TRANSITION_SCORE = -1e4

# Cap the forget gate so that the cell state cannot drift over long stretches of plain text, and the effect of the
# window's start has decayed by the end of the overlap.
_MAX_FORGET_GATE = 0.9

# The width of each gate's output range. The cell update ranges from -1 to 1.
_GATE_SCALES = np.repeat(np.float32([1, _MAX_FORGET_GATE, 1, 2]), _HIDDEN)[:, None]

# During training, state is carried across this many consecutive short windows before being reset.
_WINDOWS_PER_BATCH = 8

# With AVX-512, NumPy's ``tanh`` is faster than its ``exp``.
_HAS_FAST_TANH = any(
    kernel["current"].startswith(("AVX512", "X86_V4"))
    for kernel in opt_func_info("^tanh$").get("tanh", {}).values()
)


def encode_characters(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), BEYOND_ASCII
    ).astype(np.uint8)


def _scaled_sigmoid(exponents: np.ndarray, span: ArrayLike) -> np.ndarray:
    """Compute ``span * (1 + tanh(x)) / 2`` in place from ``exponents = -2x``. NumPy's ``tanh`` is slow on some CPUs."""
    with np.errstate(over="ignore"):
        np.exp(exponents, out=exponents)
    exponents += 1
    return np.divide(span, exponents, out=exponents)


def _tanh(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    if _HAS_FAST_TANH:
        return np.tanh(values, out=out)
    return np.subtract(_scaled_sigmoid(np.multiply(values, -2, out=out), 2), 1, out=out)


class _StepCache(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


class SequenceTagger:
    """A BiLSTM-CRF that tags nothing until trained. ``unchecked_kinds`` were learned in formats no pattern matches."""

    def __init__(self, n_kinds: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.n_tags = 2 * n_kinds + 1
        self.unchecked_kinds: set[str] = set()
        # Digits, lowercase and uppercase letters each share an initial embedding, to generalise within each class.
        classes = [
            unicodedata.category(char) if char.isalnum() else char
            for char in map(chr, range(PADDING + 1))
        ]
        weights = {
            "embedding": rng.normal(0, 1, (PADDING + 1, _EMBEDDING))[
                [classes.index(name) for name in classes]
            ],
            "recurrent": rng.normal(0, 0.2, (2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1)),
            "output": np.zeros((2, self.n_tags, _HIDDEN)),
            "bias": 3.0 * (np.arange(self.n_tags) == 0)[:, None],
            "transitions": np.zeros((self.n_tags, self.n_tags)),
        }
        weights["recurrent"][:, _FORGET_GATE, -1] = 0.5
        for inside_tag in range(2, self.n_tags, 2):
            weights["transitions"][:, inside_tag] = _INVALID_TRANSITION_SCORE
            weights["transitions"][inside_tag - 1 : inside_tag + 1, inside_tag] = 0
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def decode(
        self, windows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Run Viterbi decoding. Return the index, tags and emission margins over tag 0 of each window with a span."""
        transitions = self.weights["transitions"]
        emissions = self._emissions(windows, self._states(windows))
        scores = emissions.copy()
        batch_transitions = np.repeat(transitions[:, :, None], windows.shape[1], axis=2)
        path_scores = np.empty_like(batch_transitions)
        for position in range(1, len(scores)):
            scores[position] += np.add(
                scores[position - 1][:, None], batch_transitions, out=path_scores
            ).max(axis=0)
        no_span_score = emissions[0, 0].copy()
        for outside_emission in emissions[1:, 0]:
            no_span_score = outside_emission + (no_span_score + transitions[0, 0])
        tagged_indices = np.flatnonzero(scores[-1].max(axis=0) > no_span_score)

        scores = scores[:, :, tagged_indices]
        emissions = emissions[:, :, tagged_indices]
        tags = scores.argmax(axis=1)
        for position in range(len(scores) - 2, -1, -1):
            tags[position] = (
                scores[position] + transitions[:, tags[position + 1]]
            ).argmax(axis=0)
        margins = (
            np.take_along_axis(emissions, tags[:, None], axis=1)[:, 0] - emissions[:, 0]
        )
        return zip(tagged_indices.tolist(), tags.T, margins.T)

    def fit(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        learning_rate: float,
    ) -> None:
        """Train on batches of windows and their tags.

        Most windows start from the state carried over from the previous batch. Otherwise the cells learn to count from
        the start of a short window, and drift out of range in a long one.
        """
        state, cell, n_batches = 0.0, 0.0, 0

        def compute_batch_gradients() -> Weights:
            nonlocal state, cell, n_batches
            windows, tags = next_batch()
            steps, n_batches = list(self._steps(windows, state, cell)), n_batches + 1
            carry_mask = (
                np.arange(windows.shape[1]) + n_batches
            ) % _WINDOWS_PER_BATCH > 0
            state, cell = (
                steps[-1].inputs[:, _STATE_SLICE] * carry_mask,
                steps[-1].old_cell * carry_mask,
            )
            return self._backward(windows, tags, steps)[1]

        descend(self.weights, compute_batch_gradients, n_steps, learning_rate)

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean negative log-likelihood of ``tags`` per window, and its gradient for every weight."""
        return self._backward(windows, tags, list(self._steps(windows)))

    def _backward(
        self, windows: np.ndarray, tags: np.ndarray, steps: list[_StepCache]
    ) -> tuple[float, Weights]:
        n_windows = windows.shape[1]
        loss, d_emissions, d_transitions = self._crf_errors(
            self._emissions(windows, (step.state for step in steps)), tags
        )
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}
        grads["transitions"] += d_transitions
        grads["bias"] += d_emissions.sum(axis=(0, 2))[:, None]

        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1).astype(
            np.float32
        )
        grads["output"] += (
            d_emissions @ np.stack([step.state for step in steps]).mT
        ).sum(axis=0)
        d_lstm_outputs = self.weights["output"].mT @ d_emissions
        d_embeddings = np.empty((len(steps), 2, _EMBEDDING, n_windows), np.float32)
        d_state = d_cell = 0.0
        for t in reversed(range(len(steps))):
            inputs, gates, prev_cell, tanh_cell, _ = steps[t]
            d_state = d_state + d_lstm_outputs[t]
            d_cell = d_cell + d_state * gates[:, _OUTPUT_GATE] * (1 - tanh_cell**2)
            d_gates = 2 * gates * (1 - gates)
            d_gates[:, _INPUT_GATE] *= d_cell * gates[:, _UPDATE]
            forget_gate = gates[:, _FORGET_GATE]
            d_gates[:, _FORGET_GATE] = (
                2
                * forget_gate
                * (1 - forget_gate / _MAX_FORGET_GATE)
                * d_cell
                * prev_cell
            )
            d_gates[:, _OUTPUT_GATE] *= d_state * tanh_cell
            d_gates[:, _UPDATE] = (
                d_cell * gates[:, _INPUT_GATE] * (1 - gates[:, _UPDATE] ** 2)
            )
            grads["recurrent"] += d_gates @ inputs.mT
            d_inputs = self.weights["recurrent"].mT @ d_gates
            d_embeddings[t], d_state = (
                d_inputs[:, :_EMBEDDING],
                d_inputs[:, _STATE_SLICE],
            )
            d_cell = d_cell * forget_gate
        np.add.at(
            grads["embedding"], windows, (d_embeddings[:, 0] + d_embeddings[::-1, 1]).mT
        )
        return loss / n_windows, {
            name: grad / n_windows for name, grad in grads.items()
        }

    def _steps(
        self, windows: np.ndarray, state: ArrayLike = 0.0, cell: ArrayLike = 0.0
    ) -> Iterator[_StepCache]:
        """Run the forward pass, yielding each step's activations. Step ``n`` reads symbol ``n`` from each end."""
        scaled_weights = -2 * self.weights["recurrent"]
        for symbols in np.stack([windows, windows[::-1]], axis=1):
            inputs = np.empty(
                (2, _EMBEDDING + _HIDDEN + 1, windows.shape[1]), np.float32
            )
            inputs[:, :_EMBEDDING] = self.weights["embedding"].take(symbols, axis=0).mT
            inputs[:, _STATE_SLICE], inputs[:, -1] = state, 1
            gates = _scaled_sigmoid(scaled_weights @ inputs, _GATE_SCALES)
            gates[:, _UPDATE] -= 1
            prev_cell = cell
            cell = (
                gates[:, _FORGET_GATE] * cell
                + gates[:, _INPUT_GATE] * gates[:, _UPDATE]
            )
            tanh_cell = _scaled_sigmoid(-2 * cell, 2) - 1
            state = gates[:, _OUTPUT_GATE] * tanh_cell
            yield _StepCache(inputs, gates, prev_cell, tanh_cell, state)

    def _states(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hidden states of :meth:`_steps` without the training cache. Each overwrites the previous one."""
        inputs = np.zeros((2, _EMBEDDING + _HIDDEN + 1, windows.shape[1]), np.float32)
        inputs[:, -1] = 1
        # Use a gate-major layout so that each gate is one contiguous block for both directions.
        gates = np.empty((4, _HIDDEN, 2, windows.shape[1]), np.float32)
        gates_by_direction = gates.reshape(4 * _HIDDEN, 2, -1).swapaxes(0, 1)
        (input_gate, forget_gate, output_gate, update), cell = gates, np.zeros_like(
            gates[0]
        )
        for symbols in np.stack([windows, windows[::-1]], axis=1):
            inputs[:, :_EMBEDDING] = self.weights["embedding"].take(symbols, axis=0).mT
            np.matmul(self.weights["recurrent"], inputs, out=gates_by_direction)
            _tanh(gates, gates)
            gates[:3] += 1
            cell *= forget_gate
            cell *= _MAX_FORGET_GATE
            cell += np.multiply(input_gate, update, out=input_gate)
            cell *= 0.5
            output_gate *= _tanh(cell, update)
            output_gate *= 0.5
            inputs[:, _STATE_SLICE] = output_gate.swapaxes(0, 1)
            yield inputs[:, _STATE_SLICE]

    def _emissions(
        self, windows: np.ndarray, states: Iterator[np.ndarray]
    ) -> np.ndarray:
        emissions = np.broadcast_to(
            self.weights["bias"], (len(windows), self.n_tags, windows.shape[1])
        ).copy()
        for t, state in enumerate(states):
            forward_scores, backward_scores = self.weights["output"] @ state
            emissions[t] += forward_scores
            emissions[-1 - t] += backward_scores
        return emissions

    def _crf_errors(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward. Return the loss and emission and transition gradients (expected minus true counts)."""
        emissions = emissions.astype(np.float64) - emissions.max(axis=1, keepdims=True)
        factors = np.exp(emissions)
        transition_factors = np.exp(self.weights["transitions"].astype(np.float64))
        forward = factors.copy()
        scales = np.empty((len(tags), 1, tags.shape[1]))
        for position in range(len(tags)):
            if position:
                forward[position] *= transition_factors.T @ forward[position - 1]
            scales[position] = forward[position].sum(axis=0)
            forward[position] /= scales[position]
        factors /= scales
        backward = np.ones_like(forward)
        for position in range(len(tags) - 1, 0, -1):
            backward[position - 1] = transition_factors @ (
                factors[position] * backward[position]
            )

        one_hot = (tags[:, None] == np.arange(self.n_tags)[:, None]).astype(np.float64)
        true_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
        expected_counts = transition_factors * (
            forward[:-1] @ (factors * backward)[1:].mT
        ).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (one_hot * emissions).sum()
            - (true_counts * self.weights["transitions"]).sum()
        )
        return float(loss), forward * backward - one_hot, expected_counts - true_counts
