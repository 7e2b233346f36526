"""Tests for datasets, tuning and training, using reference computations and held-out samples."""

import json
from dataclasses import replace
from datetime import time

import numpy as np
import pytest
from closecast.plans import baselines, datasets
from closecast.settings import DEFAULTS, Settings
from closecast.sources import schemas
from closecast.sources.store import Store
from closecast.sources.tables import MissingTableError
from tests.support import (
    index_by_key,
    write_input_file,
    expected,
    make_df,
    make_random_walk_bars,
)

RUN_ID = DEFAULTS.run_id
SAMPLE_KEY = ["basket_id", "sample_no", "ticker"]


def test_loads_entire_latest_dataset_per_basket(spark, inputs, store_dir):
    write_input_file(
        inputs,
        schemas.DAILY_BARS,
        make_random_walk_bars("A", 210, 1) + make_random_walk_bars("B", 205, 2),
    )
    with pytest.raises(MissingTableError):
        datasets.newest_dataset_load(spark, inputs, store_dir)
    later_settings = Settings(start_time=time(9))
    for settings, ticker_by_basket in (
        (later_settings, {1: "B"}),
        (DEFAULTS, {1: "A", 2: "A"}),
    ):
        members = [
            {"basket_id": basket, "list_pos": 0, "ticker": ticker}
            for basket, ticker in ticker_by_basket.items()
        ]
        datasets.build_dataset(
            Store(spark, inputs, store_dir),
            settings,
            make_df(spark, schemas.WATCHLIST, members),
        )

    def load_step_counts(run_id=None):
        steps = datasets.newest_dataset_load(spark, inputs, store_dir, run_id)
        return sorted(
            steps.groupBy("basket_id", "ticker", "dataset_run_id").count().collect()
        )

    assert load_step_counts() == [
        (1, "B", later_settings.run_id, 203),
        (2, "A", RUN_ID, 208),
    ]
    assert load_step_counts(RUN_ID) == [(1, "A", RUN_ID, 208), (2, "A", RUN_ID, 208)]
    with pytest.raises(MissingTableError):
        load_step_counts("20000101_000000")
    default_run_samples = datasets.training_set_build(
        spark, inputs, store_dir, Settings(start_time=time(23))
    )
    assert default_run_samples.select("basket_id", "ticker").distinct().collect() == [
        (1, "B")
    ]


@pytest.mark.parametrize("horizon", [1, 3])
def test_multi_step_labels_use_scaling_range_of_first_label(spark, inputs, horizon):
    # Step n closes at n, so its target is n + 1. The training set has 160 of the 200 steps, and its first label is 31.
    write_input_file(
        inputs,
        schemas.DAILY_BARS,
        [
            bar | {"close_price": n}
            for n, bar in enumerate(make_random_walk_bars("A", 202, 1))
        ],
    )
    write_input_file(
        inputs, schemas.WATCHLIST, [{"basket_id": 1, "list_pos": 0, "ticker": "A"}]
    )
    samples = index_by_key(
        datasets.multi_step_training_set(spark, inputs, horizon=horizon),
        "set_name",
        "sample_no",
    )
    assert len(samples) == (131 - horizon) + (11 - horizon)
    last_sample = samples["train", 130 - horizon]
    assert (
        last_sample["label_prices"] == list(range(161 - horizon, 161))
        and last_sample["last_close_scaled"] == 1
    )
    assert last_sample["labels_scaled"] == pytest.approx(
        [1 + offset / (130 - horizon) for offset in range(horizon)]
    )


@pytest.mark.parametrize(("learning_rate", "stops_early"), [(0.01, False), (0.2, True)])
def test_early_stopping_matches_reference_gradient_descent(
    spark, awkward, store_dir, learning_rate, stops_early
):
    x, y = {"train": [], "test": []}, {"train": [], "test": []}
    steps = expected("scaled_steps", awkward).to_pandas().sort_values("step_no")
    for (set_name, _, _), group in steps.groupby(["set_name", "basket_id", "ticker"]):
        closes = group.close_scaled.tolist()
        x[set_name] += [
            [1, *closes[start : start + 30]] for start in range(len(group) - 30)
        ]
        y[set_name] += group.target_scaled.tolist()[30:]
    x, y = (
        {name: np.array(values) for name, values in splits.items()} for splits in (x, y)
    )

    weights, history, best_epoch = np.zeros(31), [], 0
    for epoch in range(50):
        weights = weights - learning_rate * 2 * x["train"].T @ (
            x["train"] @ weights - y["train"]
        ) / len(y["train"])
        losses = [
            np.mean((x[name] @ weights - y[name]) ** 2) for name in ("train", "test")
        ]
        history.append([epoch + 1, *losses, weights[0], weights[1:].sum()])
        best_epoch = epoch if losses[1] < history[best_epoch][2] else best_epoch
        if epoch - best_epoch == 5:
            break

    settings = replace(DEFAULTS, learning_rate=learning_rate)
    result = sorted(
        baselines.early_stopping_fit(spark, awkward, store_dir, settings).collect()
    )
    assert (len(history) < 50) == stops_early
    np.testing.assert_allclose([row[:5] for row in result], history, rtol=1e-8)
    assert [row.epoch_no for row in result if row.is_best] == [best_epoch + 1]
    saved_model = (
        Store(spark, awkward, store_dir)
        .runs(schemas.SEQUENCE_MODELS)
        .read(RUN_ID)
        .first()
    )
    assert [
        saved_model.epoch_no,
        saved_model.bias,
        sum(saved_model.weights),
    ] == pytest.approx([best_epoch + 1, *history[best_epoch][3:]])
