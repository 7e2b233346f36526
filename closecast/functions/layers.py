"""NumPy forward passes for the layers of the recurrent networks, run by each task on its own partition."""

from __future__ import annotations

from collections.abc import Container

import numpy as np

Tensors = dict[str, np.ndarray]

ATTENTION_HEADS = 4

# Maximum number of attention weights held in memory at once.
_ATTENTION_CELLS = 1 << 20


def layer_suffix(layer: int) -> str:
    """Return the tensor name suffix for a zero-based recurrent layer index."""
    return f"_{layer + 1}" if layer else ""


def count_layers(tensor_names: Container[str]) -> int:
    count = 1
    while f"w_hh{layer_suffix(count)}" in tensor_names:
        count += 1
    return count


def dense(tensors: Tensors, name: str, inputs: np.ndarray) -> np.ndarray:
    """Apply a linear layer with weights ``w_<name>`` and bias ``b_<name>`` to the last axis."""
    flat_inputs = inputs.reshape(-1, inputs.shape[-1])
    return (flat_inputs @ tensors[f"w_{name}"].T + tensors[f"b_{name}"]).reshape(
        *inputs.shape[:-1], -1
    )


def _split_heads(values: np.ndarray) -> np.ndarray:
    """Return a [batch, head, position, head_dim] view of [batch, position, heads * head_dim] values."""
    return values.reshape(*values.shape[:2], ATTENTION_HEADS, -1).swapaxes(1, 2)


def attention(tensors: Tensors, states: np.ndarray, query_slice: slice) -> np.ndarray:
    """Apply multi-head attention over [batch, position, hidden] states for the query positions in ``query_slice``."""
    queries, keys, values = np.split(dense(tensors, "qkv", states), 3, axis=-1)
    queries, keys, values = (
        np.ascontiguousarray(_split_heads(x))
        for x in (queries[:, query_slice], keys, values)
    )
    scaled_keys = np.ascontiguousarray(keys.mT) * queries.shape[-1] ** -0.5
    context = np.empty(states[:, query_slice].shape)
    chunk_size = max(_ATTENTION_CELLS // keys[..., 0].size, 1)
    for start in range(0, queries.shape[2], chunk_size):
        chunk = np.s_[:, :, start : start + chunk_size]
        scores = queries[chunk] @ scaled_keys
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        _split_heads(context)[chunk] = (
            scores @ values / scores.sum(axis=-1, keepdims=True)
        )
    return dense(tensors, "proj", context)


def run_recurrent_layers(tensors: Tensors, projected: np.ndarray) -> np.ndarray:
    """Run the stacked LSTM on [step, ..., gate, batch] input projections and return the last layer's hidden states."""
    states = _run_lstm_layer(projected, tensors["w_hh"], tensors["b_gates"])
    for suffix in map(layer_suffix, range(1, count_layers(tensors))):
        states = _run_lstm_layer(
            tensors[f"w_ih{suffix}"] @ states,
            tensors[f"w_hh{suffix}"],
            tensors[f"b_gates{suffix}"],
        )
    return states


def _run_lstm_layer(
    projected: np.ndarray, recurrent_weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    hidden_size = recurrent_weights.shape[-1]
    gate_slices = [
        np.s_[..., start : start + hidden_size, :]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]
    # sigmoid(x) = 0.5 * tanh(0.5 * x) + 0.5, so one tanh call activates the input, forget, cell and output gates.
    scale = np.full(projected.shape[1:], 0.5)
    scale[gate_slices[2]] = 1
    offset = 1 - scale
    bias = np.zeros_like(scale) + bias[..., None]

    states = np.empty((*projected.shape[:-2], hidden_size, projected.shape[-1]))
    hidden_state = cell_state = np.zeros_like(states[0])
    for step, step_inputs in enumerate(projected):
        gates = recurrent_weights @ hidden_state
        gates += step_inputs
        gates += bias
        gates *= scale
        np.tanh(gates, out=gates)
        gates *= scale
        gates += offset
        input_gate, forget_gate, candidate, output_gate = [
            gates[gate_slice] for gate_slice in gate_slices
        ]
        cell_state = forget_gate * cell_state + input_gate * candidate
        hidden_state = np.multiply(output_gate, np.tanh(cell_state), out=states[step])
    return states
