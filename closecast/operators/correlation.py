"""Correlation-based feature selection, using one representative (lead) ticker per basket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closecast.columns import FEATURE_COLUMNS
from closecast.functions.arrays import to_finite_array, to_vector
from closecast.functions.sql import (
    array_of,
    with_sql_columns,
    literal,
    to_aliased_columns,
    collect_ordered_list,
    string_literal_array,
)
from closecast.operators.baskets import members
from closecast.operators.indicators import with_indicators
from closecast.operators.series import (
    BAR_BYTES_PER_TASK,
    Series,
    nullify_non_finite_bars,
)
from closecast.operators.skew import FanOutJoin, fan_out_join
from closecast.runtime import estimate_input_bytes, get_task_count, compute_task_count

# The feature being forecast, which feature selection never drops.
PROTECTED_FEATURE = "close_price"

_FEATURE_NAMES = string_literal_array(FEATURE_COLUMNS)


def get_lead_tickers(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each basket's first listed ticker that has bars."""
    tickers_with_bars = watchlist.join(bars.select("ticker").distinct(), "ticker")
    return tickers_with_bars.groupBy("basket_id").agg(
        *to_aliased_columns(ticker="min_by(ticker, list_pos)")
    )


def _center_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center each row over the cells selected by ``mask``. Constant rows become exactly 0."""
    first_valid = np.take_along_axis(values, mask.argmax(axis=1, keepdims=True), axis=1)
    shifted = np.where(mask, values - first_valid, 0)
    return (
        shifted - shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    ) * mask


def _compute_correlations(history: pa.Table) -> pa.Table:
    values = np.stack([to_vector(history, name) for name in FEATURE_COLUMNS])
    is_valid = ~np.isnan(values)
    counts, coefficients = [], []
    with np.errstate(all="ignore"):
        for position in range(len(FEATURE_COLUMNS) - 1):
            pair_mask = is_valid[position] & is_valid[position + 1 :]
            centered_a = _center_rows(
                np.broadcast_to(values[position], pair_mask.shape), pair_mask
            )
            centered_b = _center_rows(values[position + 1 :], pair_mask)
            norm_product = np.sqrt(np.vecdot(centered_a, centered_a)) * np.sqrt(
                np.vecdot(centered_b, centered_b)
            )
            counts.append(pair_mask.sum(axis=1))
            coefficients.append(
                np.minimum(abs(np.vecdot(centered_a, centered_b)) / norm_product, 1)
            )
    positions_a, positions_b = np.triu_indices(len(FEATURE_COLUMNS), k=1)
    return pa.table(
        {
            "ticker": pa.repeat(history["ticker"][0], len(positions_a)),
            "position_a": positions_a.astype(np.int32),
            "position_b": positions_b.astype(np.int32),
            "n_pairs": np.concatenate(counts),
            "abs_corr": to_finite_array(np.concatenate(coefficients)),
        }
    )


def compute_ticker_correlations(features: DataFrame) -> DataFrame:
    """Compute the absolute Pearson correlation per ticker and feature pair, over bars where both have a value.

    In SQL this would take 595 aggregates, far too many for code generation, so each ticker's history is
    processed as one matrix.
    """
    pairs = (
        features.select("ticker", *FEATURE_COLUMNS)
        .repartition(get_task_count(features.sparkSession), "ticker")
        .groupBy("ticker")
        .applyInArrow(
            _compute_correlations,
            "ticker string, position_a int, position_b int, n_pairs bigint, abs_corr double",
        )
    )
    return with_sql_columns(
        pairs,
        feature_a=f"{_FEATURE_NAMES}[position_a]",
        feature_b=f"{_FEATURE_NAMES}[position_b]",
    )


def join_lead_baskets(ticker_results: DataFrame, lead_tickers: DataFrame) -> DataFrame:
    """Join each ticker's results to the baskets that use it as their lead ticker."""
    return fan_out_join(ticker_results, lead_tickers)


def get_top_correlated_pairs(
    correlations: DataFrame, threshold: float, n_pairs: int = 10
) -> DataFrame:
    """Return each ticker's most correlated pairs above the threshold. Values equal to nine decimals count as ties."""
    ranking = Series(("ticker",), "round(abs_corr, 9) DESC, position_a, position_b")
    above_threshold = correlations.filter(f"abs_corr > {literal(threshold)}")
    return with_sql_columns(
        above_threshold, rank_no=f"row_number() {ranking.ordered}"
    ).filter(f"rank_no <= {n_pairs}")


def select_features(correlations: DataFrame, threshold: float) -> DataFrame:
    """For each ticker and feature, return the first earlier feature correlated with it and a ``kept`` flag."""
    # Explode each pair into both of its positions, because the first feature never appears as position_b.
    correlated_position = f"IF(position = position_b AND abs_corr > {literal(threshold)}, position_a, NULL)"
    selection = (
        correlations.selectExpr(
            "*", "explode(array(position_a, position_b)) AS position"
        )
        .groupBy("ticker", "position")
        .agg(
            *to_aliased_columns(
                feature=f"{_FEATURE_NAMES}[position]",
                correlated_with=f"get({_FEATURE_NAMES}, min({correlated_position}))",
            )
        )
    )
    return with_sql_columns(
        selection, kept=f"correlated_with IS NULL OR feature = '{PROTECTED_FEATURE}'"
    )


def kept_features(selection: DataFrame) -> DataFrame:
    """Return the names and positions of each basket's selected features, in feature order."""
    aggregations = to_aliased_columns(
        features=collect_ordered_list("feature", "position"),
        positions="sort_array(collect_list(position))",
    )
    return selection.filter("kept").groupBy("basket_id").agg(*aggregations)


def prune_features(
    bars: DataFrame, watchlist: DataFrame, selected_features: DataFrame
) -> DataFrame:
    """Return one row per member and bar, with the basket's selected features in the ``feature_values`` array.

    Features are computed after the bars are joined to their baskets, so that only bars are shuffled.
    """
    basket_members = (
        members(watchlist)
        .join(selected_features, "basket_id")
        .select("basket_id", "ticker", "positions")
    )
    series = Series(("basket_id", "ticker"), "bar_date")
    n_tasks = compute_task_count(
        bars.sparkSession, estimate_input_bytes(bars), BAR_BYTES_PER_TASK
    )
    member_bars = (
        FanOutJoin(watchlist)
        .join(nullify_non_finite_bars(bars), basket_members)
        .repartition(n_tasks, *series.key)
    )
    feature_arrays = with_sql_columns(
        with_indicators(member_bars, series=series),
        all_values=array_of(FEATURE_COLUMNS),
    )
    return feature_arrays.selectExpr(
        "basket_id",
        "ticker",
        "bar_date",
        "transform(positions, p -> all_values[p]) AS feature_values",
    )
