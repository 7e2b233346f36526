"""Brute-force reference implementations for testing computations that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa

from closecast import definitions
from closecast.sources.schemas import MODEL_WEIGHTS
from tests.support import index_by_key, expected, read_input, run_sql

_TENSOR_NAMES = {
    "lstm": "w_ih w_hh b_gates w_out b_out",
    "lstm_attention": "w_ih w_hh b_gates w_qkv b_qkv w_proj b_proj w_mid b_mid w_out b_out",
    "lstm_cross_attention": "w_ih w_hh b_gates w_qkv b_qkv w_proj b_proj w_out b_out",
}
_FORECAST_SCHEMA = pa.schema(
    {
        "basket_id": pa.int64(),
        "ticker": pa.string(),
        "model_run_id": pa.string(),
        "model_type": pa.string(),
        "last_date": pa.date32(),
        "predicted_scaled": pa.float64(),
        "predicted_price": pa.float64(),
    }
)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def _states(sequence, w_ih, w_hh, b_gates):
    h = c = np.zeros(w_hh.shape[1])
    hidden_states = []
    for x in sequence:
        i, f, g, o = (w_ih @ x + w_hh @ h + b_gates).reshape(4, -1)
        c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
        h = _sigmoid(o) * np.tanh(c)
        hidden_states.append(h)
    return np.array(hidden_states)


def _layers(sequence, weights, ticker_index=...):
    for suffix in ("", "_2", "_3"):
        if f"w_hh{suffix}" in weights:
            sequence = _states(
                sequence,
                *(
                    weights[name + suffix][ticker_index]
                    for name in ("w_ih", "w_hh", "b_gates")
                ),
            )
    return sequence


def _apply_attention(hidden_states, query_index, weights):
    queries, keys, values = np.split(
        hidden_states @ weights["w_qkv"].T + weights["b_qkv"], 3, axis=1
    )
    head_outputs = []
    for head_dims in np.split(np.arange(hidden_states.shape[1]), 4):
        scores = (
            keys[:, head_dims]
            @ queries[query_index, head_dims]
            / np.sqrt(len(head_dims))
        )
        head_outputs.append(
            np.exp(scores) @ values[:, head_dims] / np.exp(scores).sum()
        )
    return weights["w_proj"] @ np.concatenate(head_outputs) + weights["b_proj"]


def run_forward_pass(
    model_type: str, weights: dict[str, np.ndarray], window: np.ndarray
) -> np.ndarray:
    """Return one scaled forecast per ticker from a [step, ticker, feature] window."""
    if model_type == "lstm_cross_attention":
        ticker_indices = range(window.shape[1])
        final_states = np.array(
            [_layers(window[:, i], weights, i)[-1] for i in ticker_indices]
        )
        return np.concatenate(
            [
                weights["w_out"] @ _apply_attention(final_states, i, weights)
                + weights["b_out"]
                for i in ticker_indices
            ]
        )
    hidden_states = _layers(window.reshape(len(window), -1), weights)
    if model_type == "lstm_attention":
        return (
            weights["w_out"]
            @ np.maximum(
                weights["w_mid"] @ _apply_attention(hidden_states, -1, weights)
                + weights["b_mid"],
                0,
            )
            + weights["b_out"]
        )
    return weights["w_out"] @ hidden_states[-1] + weights["b_out"]


def load_tensors(weights: pa.Table) -> dict[str, dict[str, np.ndarray]]:
    tensors = defaultdict(dict)
    for row in weights.to_pylist():
        tensors[row["model_run_id"]][row["tensor_name"]] = np.array(
            row["weights"], dtype=float
        ).reshape(row["dims"])
    return tensors


def compute_live_forecasts(
    input_dir: str, scaled_values: pa.Table, stride: int = 1
) -> pa.Table:
    """Run the production models on every ``stride``-th window of scaled values, counting back from the latest."""
    lineage = index_by_key(expected("production_lineage", input_dir), "basket_id")
    ranges = index_by_key(
        expected("finite_ranges", input_dir), "dataset_run_id", "ticker", "feature"
    )
    tensors = load_tensors(read_input(input_dir, MODEL_WEIGHTS))
    rows = []
    for basket_id, basket_values in (
        scaled_values.to_pandas()
        .sort_values(["bar_date", "ticker_idx", "feature_idx"])
        .groupby("basket_id")
    ):
        model = lineage[basket_id] | {
            "model_type": lineage[basket_id]["model_type"] or "lstm"
        }
        dates = basket_values["bar_date"].unique()
        features = (
            basket_values["scaled_value"]
            .to_numpy()
            .reshape(len(dates), len(model["tickers"]), -1)
        )
        try:
            weights = {
                name: tensors[model["model_run_id"]][name]
                for name in _TENSOR_NAMES[model["model_type"]].split()
            }
            run_forward_pass(model["model_type"], weights, features[:30])
        except (KeyError, ValueError):
            continue
        nan_if_invalid = (
            0.0
            if all(np.isfinite(tensor).all() for tensor in weights.values())
            else np.nan
        )
        for end in range(len(dates), 29, -stride):
            predictions = (
                run_forward_pass(model["model_type"], weights, features[end - 30 : end])
                + nan_if_invalid
            )
            for ticker, prediction in zip(model["tickers"], predictions):
                target_range = ranges[model["dataset_run_id"], ticker, "target"]
                price = (
                    prediction * target_range["width"] + target_range["data_min"]
                    if target_range["width"] is not None
                    else np.nan
                )
                forecast = {
                    "ticker": ticker,
                    "last_date": dates[end - 1],
                    "predicted_scaled": prediction,
                }
                rows.append(model | forecast | {"predicted_price": price})
    return pa.Table.from_pandas(pd.DataFrame(rows), _FORECAST_SCHEMA)


def compute_expected_after_ingest(name: str, input_dir: str) -> pa.Table:
    """Return the expected rows of the named SQL definition after the daily bar ingest."""
    bars_query = definitions.build_query("bars_after_ingest")
    return run_sql(
        f"WITH ingested AS ({bars_query}) SELECT * FROM ({definitions.build_query(name, 'ingested')})",
        input_dir,
    )


def median_percentage_error(predicted: pd.Series, actual: pd.Series) -> float:
    return float(((predicted - actual).abs() / actual.abs())[actual != 0].median())


def with_expected_samples(forecasts, input_dir):
    """Assert that forecasts match the test samples 1:1, then join each ticker's mean train label and last input close."""
    samples = expected("training_set_build", input_dir).to_pandas()
    test = samples[samples.set_name == "test"]
    train = samples[samples.set_name == "train"]
    forecasts = forecasts.toPandas()
    joined = forecasts.merge(
        test, on=["basket_id", "sample_no", "ticker", "last_date"], validate="1:1"
    )
    assert len(joined) == len(test) == len(forecasts)
    assert (joined.actual_price == joined.label_price).all() and np.isfinite(
        joined.predicted_price
    ).all()
    closes = (
        expected("feature_dataset_build", input_dir)
        .to_pandas()
        .rename(columns={"bar_date": "last_date"})
    )
    mean_labels = (
        train.groupby(["basket_id", "ticker"]).label_price.mean().rename("mean_label")
    )
    return joined.join(mean_labels, on=["basket_id", "ticker"]).merge(
        closes, on=["basket_id", "ticker", "last_date"]
    )
