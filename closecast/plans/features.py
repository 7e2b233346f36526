"""Feature preparation: gap filling, labelling, calendar alignment and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS
from closecast.operators import correlation, indicators, series
from closecast.operators.baskets import filter_listed_tickers
from closecast.operators.dataset import build_bar_panel
from closecast.operators.training_sets import apply_scaler_ranges
from closecast.runtime import run_in_parallel, materialize
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import (
    DAILY_BARS,
    KEPT_FEATURES,
    PRUNED_FEATURES,
    SCALER_RANGES,
    WATCHLIST,
)
from closecast.sources.store import Store


def gap_fill(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the stored bars with missing values forward-filled, then backward-filled."""
    return series.fill_gaps(
        series.prepare_histories(Store(spark, input_dir, store_dir).read(DAILY_BARS)),
        BAR_VALUE_COLUMNS,
    )


def next_close_target(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Label each gap-filled bar with the next bar's close, dropping rows that still have missing values."""
    return series.label_next_close(Store(spark, input_dir, store_dir).read(DAILY_BARS))


def calendar_alignment(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Align each basket's bars to a shared calendar, forward-filling dates on which a ticker did not trade."""
    store = Store(spark, input_dir, store_dir)
    steps = build_bar_panel(store.read(WATCHLIST), store.read(DAILY_BARS)).steps()
    return steps.select(
        "basket_id", *BAR_KEY, "step_no", "observed", *BAR_VALUE_COLUMNS
    )


def sliding_sequences(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    horizon: int = 1,
) -> DataFrame:
    """Build sliding-window sequences of closes and volumes from each ticker's history.

    The label is the target of the bar after the sequence, i.e. the close two bars after the last input. If
    ``horizon`` is greater than 1, the labels are arrays covering ``horizon`` bars.
    """
    bars = Store(spark, input_dir, store_dir).read(DAILY_BARS)
    inputs = {"closes": "close_price", "volumes": "volume"}
    labels = {"label_date": "target_date", "label_price": "target"}
    labelled_bars = series.label_next_close(bars, list(inputs.values()))
    samples = series.build_sequences(
        labelled_bars, series.DAILY, settings.sequence_length, inputs, labels, horizon
    )
    return samples.select(
        "ticker", "sample_no", "first_date", "last_date", *inputs, *labels
    )


def stored_scaler_apply(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply every saved scaler to the full bar histories and count out-of-range values."""
    store = Store(spark, input_dir, store_dir)
    return apply_scaler_ranges(
        series.prepare_histories(store.read(DAILY_BARS)),
        store.read(SCALER_RANGES),
        BAR_VALUE_COLUMNS,
    )


def feature_null_audit(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the nulls per ticker and feature that are forward-filled, backward-filled or left unfilled."""
    return indicators.audit_nulls(Store(spark, input_dir, store_dir).read(DAILY_BARS))


def _compute_lead_correlations(store: Store) -> tuple[DataFrame, DataFrame]:
    """Return the feature correlations for each lead ticker and the mapping of baskets to lead tickers."""
    bars = store.read(DAILY_BARS)
    lead_tickers = materialize(
        correlation.get_lead_tickers(store.read(WATCHLIST), bars)
    )
    return (
        correlation.compute_ticker_correlations(
            indicators.build_feature_table(filter_listed_tickers(bars, lead_tickers))
        ),
        lead_tickers,
    )


def feature_correlation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute absolute pairwise feature correlations for each basket, using its first ticker that has bars."""
    pairs = correlation.join_lead_baskets(
        *_compute_lead_correlations(Store(spark, input_dir, store_dir))
    )
    return pairs.select(
        "basket_id", "feature_a", "feature_b", "ticker", "n_pairs", "abs_corr"
    )


def top_correlated_pairs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each basket's ten most correlated feature pairs above the correlation threshold."""
    correlations, lead_tickers = _compute_lead_correlations(
        Store(spark, input_dir, store_dir)
    )
    pairs = correlation.join_lead_baskets(
        correlation.get_top_correlated_pairs(
            correlations, settings.correlation_threshold
        ),
        lead_tickers,
    )
    return pairs.select("basket_id", "rank_no", "feature_a", "feature_b", "abs_corr")


def correlated_feature_pruning(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop features highly correlated with an earlier one, and store each member's rows with the remaining features.

    The close is never dropped. Returns the keep/drop decision for each basket and feature.
    """
    store = Store(spark, input_dir, store_dir)
    watchlist = store.read(WATCHLIST)
    correlations, lead_tickers = _compute_lead_correlations(store)
    ticker_selection = correlation.select_features(
        correlations, settings.correlation_threshold
    )
    basket_selection = materialize(
        correlation.join_lead_baskets(ticker_selection, lead_tickers)
    )
    selected_features = correlation.kept_features(basket_selection)
    pruned_dataset = correlation.prune_features(
        store.read(DAILY_BARS), watchlist, selected_features
    )
    run_in_parallel(
        spark,
        lambda: store.runs(KEPT_FEATURES).write(settings.run_id, selected_features),
        lambda: store.runs(PRUNED_FEATURES).write(settings.run_id, pruned_dataset),
    )
    return basket_selection.select("basket_id", "feature", "correlated_with", "kept")
