"""Baseline forecasters for benchmarking the production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import TARGET_COLUMN
from closecast.operators import autoregression, pooled, training_sets
from closecast.operators.dataset import build_feature_panel
from closecast.operators.training_sets import Split
from closecast.runtime import materialize
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import DAILY_BARS, SEQUENCE_MODELS, WATCHLIST
from closecast.sources.store import Store


def ar1_baseline(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit an AR(1) model on each ticker's earlier closes and evaluate it on the remaining history."""
    return autoregression.fit_and_test(
        Store(spark, input_dir, store_dir).read(DAILY_BARS), Split.of(settings)
    )


def walk_forward_backtest(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    min_pairs: int = 30,
) -> DataFrame:
    """Backtest the AR(1) model over the full history, refitting and forecasting daily without look-ahead bias."""
    return autoregression.walk_forward(
        Store(spark, input_dir, store_dir).read(DAILY_BARS), min_pairs
    )


def early_stopping_fit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a pooled linear model on all samples' closes with early stopping, and save the best epoch.

    Returns every epoch that ran before the test loss stopped improving.
    """
    store = Store(spark, input_dir, store_dir)
    panel = build_feature_panel(
        store.read(WATCHLIST), store.read(DAILY_BARS), ["close_price", TARGET_COLUMN]
    )
    scaled_steps = training_sets.scale_steps(
        panel.steps(), Split.of(settings), ["close_price"]
    )
    epochs = materialize(pooled.descend(scaled_steps, settings))
    store.runs(SEQUENCE_MODELS).write(settings.run_id, epochs.filter("is_best"))
    return epochs.drop("weights")
