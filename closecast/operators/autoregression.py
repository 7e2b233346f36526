"""Baseline forecaster: a per-ticker AR(1) regression of each close on the previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closecast.functions.numeric import nullify_non_finite, percentage_error
from closecast.functions.sql import with_sql_columns, to_aliased_columns
from closecast.operators.series import DAILY, by_ticker, closes
from closecast.operators.training_sets import Split


def _build_lag_pairs(bars: DataFrame) -> DataFrame:
    """Pair each close ``y`` with the previous close ``x``, which is null on a ticker's first row (``pair_no`` 0)."""
    return with_sql_columns(
        by_ticker(closes(bars)),
        x=f"lag(close_price) {DAILY.ordered}",
        y="close_price",
        pair_no=f"row_number() {DAILY.ordered} - 1",
        n_steps=f"count(*) {DAILY.whole} - 1",
    )


def _with_ols_fit(pairs: DataFrame, x: str, frame: str) -> DataFrame:
    """Add the least-squares ``slope`` and ``intercept`` over a window frame. Both are null if ``x`` has no variance."""
    return with_sql_columns(
        pairs,
        slope=f"regr_slope(y, {x}) {frame}",
        intercept=f"regr_intercept(y, {x}) {frame}",
    )


def fit_and_test(bars: DataFrame, split: Split) -> DataFrame:
    """Fit each ticker's model on its earlier pairs, compute test MAPE on the rest, and forecast the next close."""
    pairs = with_sql_columns(
        _build_lag_pairs(bars), is_test=f"pair_no > {split.train_steps}"
    )
    results = (
        _with_ols_fit(pairs, "IF(is_test, NULL, x)", DAILY.whole)
        .groupBy("ticker")
        .agg(
            *to_aliased_columns(
                n_train="count_if(pair_no > 0 AND NOT is_test)",
                n_test="count_if(is_test)",
                slope="max(slope)",
                intercept="max(intercept)",
                test_mape=f"avg(IF(is_test, {percentage_error('intercept + slope * x', 'y')}, NULL))",
                next_close="max_by(intercept + slope * y, pair_no)",
            )
        )
    )
    all_results = (
        bars.select("ticker")
        .distinct()
        .join(results, "ticker", "left")
        .fillna(0, ["n_train", "n_test"])
    )
    return nullify_non_finite(
        all_results, "slope", "intercept", "test_mape", "next_close"
    )


def walk_forward(bars: DataFrame, min_pairs: int) -> DataFrame:
    """Predict each close from an expanding-window regression over at least ``min_pairs`` earlier pairs.

    The window maintains running moments, so daily refitting takes only one pass over the history.
    """
    fitted = _with_ols_fit(_build_lag_pairs(bars), "x", DAILY.earlier).filter(
        f"pair_no > {min_pairs}"
    )
    forecasts = fitted.selectExpr(
        "ticker",
        "bar_date",
        "bigint(pair_no) - 1 AS n_train",
        "x AS previous_close",
        "y AS actual_price",
        "intercept + slope * x AS predicted_price",
    )
    return nullify_non_finite(forecasts, "predicted_price")
