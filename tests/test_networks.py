"""Tests that network scoring matches a reference implementation regardless of width, depth and tiling."""

import numpy as np
import pytest

from closecast.functions.architectures import NETWORKS, ModelDimensions
from closecast.operators import scoring
from closecast.sources.schemas import MODEL_WEIGHTS
from tests.brute_force import run_forward_pass
from tests.support import index_by_key, make_df

NETWORK_SIZE = ModelDimensions(tickers=7, features=3, steps=6, hidden=32, layers=3)


@pytest.mark.parametrize("model_type", NETWORKS)
def test_deep_network_scores_match_brute_force_and_preserve_notes_column(
    spark, model_type
):
    rng = np.random.default_rng(5)
    shapes = NETWORKS[model_type].shapes(NETWORK_SIZE)
    tensors = {
        name: rng.normal(0, 0.3, shape).astype(np.float32).astype(float)
        for name, shape in shapes.items()
    }
    inputs = rng.normal(size=(20, NETWORK_SIZE.tickers, NETWORK_SIZE.features))

    model = {
        "basket_id": 1,
        "model_run_id": "run",
        "model_type": model_type,
        "n_tickers": 7,
        "n_features": 3,
    }
    weights = [
        {
            "model_run_id": "run",
            "tensor_name": name,
            "dims": tensor.shape,
            "weights": tensor.ravel().tolist(),
        }
        for name, tensor in tensors.items()
    ]
    steps_df = spark.createDataFrame(
        [
            (1, ticker, step, inputs[step, ticker].tolist())
            for step, ticker in np.ndindex(inputs.shape[:2])
        ],
        "basket_id long, ticker_idx int, step_no int, inputs array<double>",
    )
    tiling_options = {"block_size": 3, "tile_cells": 1, "tile_tickers": 4}
    models_df = spark.createDataFrame([model])
    weights_df = make_df(spark, MODEL_WEIGHTS, weights)
    scores = scoring.score(
        models_df,
        weights_df,
        steps_df,
        NETWORK_SIZE.steps,
        ["step_no", "ticker_idx", "NULL"],
        **tiling_options
    )

    scores_by_key = index_by_key(scores, "step_no", "ticker_idx")
    assert len(scores_by_key) == 15 * NETWORK_SIZE.tickers
    for last_step in range(NETWORK_SIZE.steps - 1, len(inputs)):
        for ticker, expected_score in enumerate(
            run_forward_pass(
                model_type,
                tensors,
                inputs[last_step + 1 - NETWORK_SIZE.steps : last_step + 1],
            )
        ):
            assert scores_by_key[last_step, ticker][
                "predicted_scaled"
            ] == pytest.approx(expected_score, abs=1e-12)
            assert scores_by_key[last_step, ticker]["notes"] == [
                last_step,
                ticker,
                None,
            ]
