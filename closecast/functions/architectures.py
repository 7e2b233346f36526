"""Model architectures, each split into a per-block encoding stage and a basket-wide combine stage.

``encode`` takes a block of a basket's tickers and reduces their inputs to a small vector per time step.
``combine`` turns the encodings of all blocks into scaled forecasts. Scoring runs the two as separate
Spark stages, so no task has to hold all of a large basket's inputs in memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closecast.columns import FEATURE_COLUMNS
from closecast.functions.layers import (
    ATTENTION_HEADS,
    Tensors,
    attention,
    count_layers,
    dense,
    layer_suffix,
    run_recurrent_layers,
)

Shapes = dict[str, tuple[int, ...]]

CLOSE_INDEX = FEATURE_COLUMNS.index("close_price")

# Batch size for recurrent layers: large enough to vectorize, small enough to fit in the CPU cache.
_SEQUENCES_PER_BATCH = 512


class ModelDimensions(NamedTuple):
    """The dimensions that determine a model's tensor shapes."""

    tickers: int
    features: int
    steps: int
    hidden: int = 0
    layers: int = 1


class Architecture(ABC):
    """Base class for models that are stored as tensors and scored in two stages."""

    # True if the combine stage is quadratic in the number of tickers, which makes it worth parallelizing too.
    is_quadratic = False

    @abstractmethod
    def shapes(self, dims: ModelDimensions) -> Shapes:
        """Return the expected shape of each tensor, keyed by name."""

    @abstractmethod
    def accepts(self, dims: ModelDimensions) -> bool:
        """Return whether the dimensions are valid for this architecture."""

    @abstractmethod
    def ticker_axes(self, dims: ModelDimensions) -> dict[str, int | None]:
        """Map each tensor used by :meth:`encode` to the axis that is sharded by ticker, or None if it is shared."""

    @abstractmethod
    def encode(self, tensors: Tensors, inputs: np.ndarray, seq_len: int) -> np.ndarray:
        """Encode [ticker, step, feature] inputs as one row per step, or one per window of ``seq_len`` steps."""

    @abstractmethod
    def combine(
        self,
        tensors: Tensors,
        encodings: list[np.ndarray],
        ticker_slice: slice,
        seq_len: int,
    ) -> np.ndarray:
        """Compute [window, ticker] forecasts for ``ticker_slice`` from all encodings and the remaining tensors."""

    def measured(
        self, stored_shapes: Shapes, dims: ModelDimensions
    ) -> ModelDimensions | None:
        """Return ``dims`` with the hidden size and layer count inferred, or None if the stored shapes are invalid."""
        dims = dims._replace(
            hidden=(stored_shapes.get("w_hh") or (0,))[-1],
            layers=count_layers(stored_shapes),
        )
        return (
            dims
            if self.accepts(dims) and self.shapes(dims).items() <= stored_shapes.items()
            else None
        )


def _dense_shapes(**layers: tuple[int, int]) -> Shapes:
    weight_shapes = {f"w_{name}": shape for name, shape in layers.items()}
    return weight_shapes | {f"b_{name}": shape[:1] for name, shape in layers.items()}


def _attention_shapes(hidden_size: int) -> Shapes:
    return _dense_shapes(
        qkv=(3 * hidden_size, hidden_size), proj=(hidden_size, hidden_size)
    )


def _recurrent_shapes(
    dims: ModelDimensions, n_inputs: int, *leading_dims: int
) -> Shapes:
    shapes = {}
    gate_shape = (*leading_dims, 4 * dims.hidden)
    for layer in range(dims.layers):
        shapes[f"w_ih{layer_suffix(layer)}"] = (
            *gate_shape,
            dims.hidden if layer else n_inputs,
        )
        shapes[f"w_hh{layer_suffix(layer)}"] = (*gate_shape, dims.hidden)
        shapes[f"b_gates{layer_suffix(layer)}"] = gate_shape
    return shapes


def _window_batches(
    projected: np.ndarray, seq_len: int, batch_size: int
) -> list[np.ndarray]:
    """Split [..., gate, step] values into batches of sliding-window views shaped [window step, ..., gate, window].

    Overlapping windows share their input projections, so each step is projected once instead of 30 times.
    """
    windows = np.moveaxis(
        sliding_window_view(np.ascontiguousarray(projected), seq_len, axis=-1), -1, 0
    )
    return [
        windows[..., start : start + batch_size]
        for start in range(0, windows.shape[-1], batch_size)
    ]


class RecurrentNetwork(Architecture):
    """Base class for recurrent models with a configurable hidden size and layer count."""

    hidden_multiple = ATTENTION_HEADS

    def accepts(self, dims):
        return dims.hidden > 0 and dims.hidden % self.hidden_multiple == 0


class PlainLstm(RecurrentNetwork):
    """A single LSTM over the concatenated features of all tickers, forecasting from its final hidden state."""

    hidden_multiple = 1

    def shapes(self, dims):
        return _recurrent_shapes(
            dims, dims.tickers * dims.features
        ) | self._head_shapes(dims)

    def _head_shapes(self, dims: ModelDimensions) -> Shapes:
        return _dense_shapes(out=(dims.tickers, dims.hidden))

    def _head(self, tensors: Tensors, states: np.ndarray) -> np.ndarray:
        return dense(tensors, "out", states[-1].T)

    def ticker_axes(self, dims):
        return {"w_ih": 1}

    def encode(self, tensors, inputs, seq_len):
        return inputs.swapaxes(0, 1).reshape(inputs.shape[1], -1) @ tensors["w_ih"].T

    def combine(self, tensors, encodings, ticker_slice, seq_len):
        batches = _window_batches(sum(encodings).T, seq_len, _SEQUENCES_PER_BATCH)
        return np.concatenate(
            [
                self._head(tensors, run_recurrent_layers(tensors, batch))
                for batch in batches
            ]
        )[:, ticker_slice]


class TimeAttentionLstm(PlainLstm):
    """An LSTM with temporal attention: the last step attends over the hidden states of all steps."""

    hidden_multiple = ATTENTION_HEADS

    def _head_shapes(self, dims):
        mid_size = dims.hidden // 2
        return _attention_shapes(dims.hidden) | _dense_shapes(
            mid=(mid_size, dims.hidden), out=(dims.tickers, mid_size)
        )

    def _head(self, tensors, states):
        context = attention(tensors, states.transpose(2, 0, 1), slice(-1, None))[:, 0]
        return dense(tensors, "out", np.maximum(dense(tensors, "mid", context), 0))


class CrossAttentionLstm(RecurrentNetwork):
    """One LSTM per ticker, followed by attention across the tickers' final hidden states."""

    is_quadratic = True

    def shapes(self, dims):
        head_shapes = _attention_shapes(dims.hidden) | _dense_shapes(
            out=(1, dims.hidden)
        )
        return _recurrent_shapes(dims, dims.features, dims.tickers) | head_shapes

    def ticker_axes(self, dims):
        return dict.fromkeys(_recurrent_shapes(dims, dims.features), 0)

    def encode(self, tensors, inputs, seq_len):
        batches = _window_batches(
            tensors["w_ih"] @ inputs.mT,
            seq_len,
            max(_SEQUENCES_PER_BATCH // len(inputs), 64),
        )
        states = np.concatenate(
            [
                run_recurrent_layers(tensors, batch)[-1].transpose(2, 0, 1).copy()
                for batch in batches
            ]
        )
        return states.reshape(len(states), -1)

    def combine(self, tensors, encodings, ticker_slice, seq_len):
        states = np.concatenate(encodings, axis=1).reshape(
            len(encodings[0]), -1, len(tensors["b_proj"])
        )
        return dense(tensors, "out", attention(tensors, states, ticker_slice))[..., 0]


def build_change_features(
    features: np.ndarray, seq_len: int, non_constant_mask: np.ndarray
) -> np.ndarray:
    """Build the ridge model's inputs for each sliding window over [step, feature] values.

    Each row holds the lagged closes minus the last close, newest first, followed by each feature's change over the
    last step. A feature that was constant in the ticker's training data has no scale, so ``non_constant_mask`` zeroes
    its change. A constant window, such as the padding before a ticker's listing, is all zeros and does not affect
    the fit.
    """
    closes = sliding_window_view(features[:, CLOSE_INDEX], seq_len)
    last_change = (
        features[seq_len - 1 :] - features[max(seq_len - 2, 0) :][: len(closes)]
    )
    return np.hstack(
        (closes[:, ::-1][:, 1:] - closes[:, -1:], last_change * non_constant_mask)
    )


class Ridge(Architecture):
    """A linear model that predicts the last close plus a weighted sum of :func:`build_change_features`.

    The weights are shared across the basket. ``w_out`` and ``b_out`` convert each ticker's last close from its
    close scale to its label scale, and ``varied`` is a mask that is 1 for its non-constant features.
    """

    def shapes(self, dims):
        ticker_shapes = {
            "w_out": (dims.tickers,),
            "b_out": (dims.tickers,),
            "varied": (dims.tickers, dims.features),
        }
        return {"w_changes": (dims.steps - 1 + dims.features,)} | ticker_shapes

    def accepts(self, dims):
        return dims.features == len(FEATURE_COLUMNS)

    def ticker_axes(self, dims):
        return {"w_changes": None, "w_out": 0, "b_out": 0, "varied": 0}

    def encode(self, tensors, inputs, seq_len):
        changes = (
            build_change_features(features, seq_len, mask)
            for features, mask in zip(inputs, tensors["varied"])
        )
        predicted_deltas = np.transpose(
            [ticker_changes @ tensors["w_changes"] for ticker_changes in changes]
        )
        return (
            inputs[:, seq_len - 1 :, CLOSE_INDEX].T * tensors["w_out"]
            + tensors["b_out"]
            + predicted_deltas
        )

    def combine(self, tensors, encodings, ticker_slice, seq_len):
        return np.concatenate(encodings, axis=1)[:, ticker_slice]


RIDGE = "ridge_on_changes"
NETWORKS: dict[str, RecurrentNetwork] = {
    "lstm": PlainLstm(),
    "lstm_attention": TimeAttentionLstm(),
    "lstm_cross_attention": CrossAttentionLstm(),
}
ARCHITECTURES: dict[str, Architecture] = NETWORKS | {RIDGE: Ridge()}
