"""Evaluate training runs on their holdout samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.operators import evaluation
from closecast.sources.schemas import HOLDOUT_OUTPUTS, MODEL_RUNS, SCALER_RANGES
from closecast.sources.store import Store

PLOTTED_SAMPLES = 20


def _unscale_outputs(store: Store, outputs: DataFrame) -> DataFrame:
    return evaluation.in_prices(
        outputs, store.read(MODEL_RUNS), store.read(SCALER_RANGES)
    )


def model_evaluation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each run's scaled test loss, plus price errors and directional accuracy averaged over its tickers."""
    store = Store(spark, input_dir, store_dir)
    return evaluation.per_run(
        _unscale_outputs(store, store.read(HOLDOUT_OUTPUTS)), store.read(MODEL_RUNS)
    )


def ticker_evaluation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return squared error, percentage error and directional accuracy on unscaled prices per run and ticker."""
    store = Store(spark, input_dir, store_dir)
    return evaluation.per_ticker(_unscale_outputs(store, store.read(HOLDOUT_OUTPUTS)))


def recent_holdout_points(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the last 20 actual and predicted holdout prices per run and ticker for plotting."""
    store = Store(spark, input_dir, store_dir)
    points = _unscale_outputs(
        store, evaluation.newest_samples(store.read(HOLDOUT_OUTPUTS), PLOTTED_SAMPLES)
    )
    return points.select(
        "model_run_id",
        "ticker",
        "sample_no",
        "point_no",
        "actual_price",
        "predicted_price",
    )


def last_holdout_prediction(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the last predicted holdout price per run and ticker. It is never published as a live prediction."""
    store = Store(spark, input_dir, store_dir)
    latest_predictions = _unscale_outputs(
        store, evaluation.newest_samples(store.read(HOLDOUT_OUTPUTS), 1)
    )
    return latest_predictions.select(
        "model_run_id", "ticker", "sample_no", "predicted_price"
    )
