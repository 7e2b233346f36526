"""Join intraday forecasts to their actual closing prices.

Intraday bars exist only for intervals with trades, so a forecast's target time is not known in advance. The training
label is the close of the member's first bar after the basket's next step; two as-of joins locate that same bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from closecast.functions.numeric import percentage_error, same_direction
from closecast.functions.sql import with_sql_columns, literal, to_aliased_columns
from closecast.operators.series import Series

_MODEL_KEY = ("interval_minutes", "basket_id", "model_run_id")

# Sort newest first. Lookup rows sort before bars with the same timestamp, which excludes exact matches.
_REVERSE_TIME_SERIES = Series(("ticker",), "moment DESC, bar IS NOT NULL")


def with_next_bar(df: DataFrame, bars: DataFrame, time_column: str) -> DataFrame:
    """Add ``next_bar``: the start and close of the ticker's first bar starting strictly after ``time_column``, or null.

    Bars and lookup keys are unioned and matched in one sorted pass. The keys are deduplicated first, so the size of
    each ticker's window partition is bounded by the calendar, however many rows share a timestamp.
    """
    lookup_keys = (
        df.selectExpr("ticker", f"{time_column} AS moment").dropna().distinct()
    )
    keyed_bars = bars.selectExpr(
        "ticker", "bar_start AS moment", "struct(bar_start, close_price) AS bar"
    )
    combined = keyed_bars.unionByName(lookup_keys, allowMissingColumns=True)
    next_bars = with_sql_columns(
        combined, next_bar=f"last(bar, true) {_REVERSE_TIME_SERIES.so_far}"
    ).filter("bar IS NULL")
    return df.join(
        next_bars.selectExpr("ticker", f"moment AS {time_column}", "next_bar"),
        ["ticker", time_column],
        "left",
    )


def with_errors(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add actuals and error metrics to each forecast. They are null until its interval's ``bars`` include the target bar.

    Direction accuracy is measured relative to the last close in the model's input.
    """
    forecast_key = [*_MODEL_KEY, "last_start"]
    next_bars = with_next_bar(forecasts, bars, "last_start")
    next_steps = next_bars.groupBy(*forecast_key).agg(
        *to_aliased_columns(next_step="min(next_bar.bar_start)")
    )
    forecasts_with_actuals = with_next_bar(
        forecasts.join(next_steps, forecast_key), bars, "next_step"
    )
    actual = "next_bar.close_price"
    return forecasts_with_actuals.select(
        *forecasts.columns,
        *to_aliased_columns(
            actual_start="next_bar.bar_start",
            actual_price=actual,
            mae=f"abs(predicted_price - {actual})",
            mape=percentage_error("predicted_price", actual),
            direction_accuracy=same_direction(
                "predicted_price - last_close", f"{actual} - last_close"
            ),
        ),
    )


def decide_retraining(
    errors: DataFrame, mape_max: float, direction_min: float
) -> DataFrame:
    """Flag a model for retraining if any member's mean :func:`with_errors` metrics breach a threshold. Nulls are ignored."""
    member_metrics = errors.groupBy(*_MODEL_KEY, "ticker").agg(
        *to_aliased_columns(
            n_predicted="count(*)",
            n_scored="count(mae)",
            mape="avg(mape)",
            direction="avg(direction_accuracy)",
        )
    )
    n_breaches = (
        f"count_if(mape > {literal(mape_max)} OR direction < {literal(direction_min)})"
    )
    return member_metrics.groupBy(*_MODEL_KEY).agg(
        *to_aliased_columns(
            n_predicted="sum(n_predicted)",
            n_scored="sum(n_scored)",
            worst_mape="max(mape)",
            worst_direction_accuracy="min(direction)",
            n_breaches=n_breaches,
            retrain=f"{n_breaches} > 0",
        )
    )
