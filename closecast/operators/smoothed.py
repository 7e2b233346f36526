"""Indicators based on exponential moving averages, implemented in pure SQL over a scan.

Bars with a null input are partitioned into a separate series, so the averages skip them and their indicators are null.
Results match ``indicators.with_indicators``, which computes them in the Arrow pass that the full table already needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from closecast.functions.numeric import nullify_non_finite
from closecast.functions.recurrences import WILDER_PERIOD, span_to_alpha
from closecast.functions.sql import all_not_null, with_sql_columns
from closecast.operators.scan import Scan, Smoothing

_WILDER_ALPHA = 1 / WILDER_PERIOD
_TRUE_RANGE = "greatest(high_price - low_price, abs(high_price - previous_close), abs(low_price - previous_close))"


def _number_non_null_rows(
    df: DataFrame, scan: Scan, *input_columns: str
) -> tuple[DataFrame, Scan]:
    split_scan = scan.split_by("is_present")
    return (
        split_scan.number(with_sql_columns(df, is_present=all_not_null(input_columns))),
        split_scan,
    )


def _percent_expr(numerator: str, denominator: str) -> str:
    return f"100 * coalesce(try_divide({numerator}, {denominator}), 0)"


def _after_warm_up_expr(min_periods: int, value: str, default: str = "NULL") -> str:
    return f"IF(position + 1 >= {min_periods}, {value}, {default})"


def _append_indicators(
    bars: DataFrame, smoothed: DataFrame, **indicators: str
) -> DataFrame:
    masked = with_sql_columns(
        smoothed,
        **{name: f"IF(is_present, {sql}, NULL)" for name, sql in indicators.items()},
    )
    return nullify_non_finite(masked.select(*bars.columns, *indicators), *indicators)


def with_momentum(bars: DataFrame, scan: Scan, close: str = "close_price") -> DataFrame:
    """Add ``ema_50``, ``ema_200``, ``macd`` and ``rsi``."""
    numbered, scan = _number_non_null_rows(bars, scan, close)
    smoothed = scan.smooth(
        scan.with_previous(numbered, previous_close=close),
        **{
            f"span_{span}": Smoothing(close, span_to_alpha(span))
            for span in (12, 26, 50, 200)
        },
        gain=Smoothing(f"greatest({close} - previous_close, 0)", _WILDER_ALPHA),
        loss=Smoothing(f"greatest(previous_close - {close}, 0)", _WILDER_ALPHA),
    )
    return _append_indicators(
        bars,
        smoothed,
        ema_50=_after_warm_up_expr(50, "span_50"),
        ema_200=_after_warm_up_expr(200, "span_200"),
        macd=_after_warm_up_expr(26, "span_12 - span_26"),
        rsi=_after_warm_up_expr(
            WILDER_PERIOD, f"100 - {_percent_expr('loss', 'gain + loss')}"
        ),
    )


def with_ranges(bars: DataFrame, scan: Scan) -> DataFrame:
    """Add ``atr``, ``di_positive``, ``di_negative`` and ``adx``. ADX is smoothed twice, so it needs a second pass."""
    numbered, scan = _number_non_null_rows(
        bars, scan, "high_price", "low_price", "close_price"
    )
    up_move = "high_price - previous_high"
    down_move = "previous_low - low_price"
    movement_exprs = {
        "ups": f"IF({up_move} > greatest({down_move}, 0), {up_move}, 0)",
        "downs": f"IF({down_move} > greatest({up_move}, 0), {down_move}, 0)",
        "ranges": _TRUE_RANGE,
    }
    smoothed = scan.smooth(
        scan.with_previous(
            numbered,
            **{
                f"previous_{name}": f"{name}_price" for name in ("high", "low", "close")
            },
        ),
        all_ranges=Smoothing(_TRUE_RANGE, _WILDER_ALPHA, seed=WILDER_PERIOD),
        **{
            name: Smoothing(sql, _WILDER_ALPHA, first=1, seed=WILDER_PERIOD)
            for name, sql in movement_exprs.items()
        },
    )
    with_di = with_sql_columns(
        smoothed,
        positive=_percent_expr("ups", "ranges"),
        negative=_percent_expr("downs", "ranges"),
    )
    dx_expr = _percent_expr("abs(positive - negative)", "positive + negative")
    return _append_indicators(
        bars,
        scan.smooth(
            with_di,
            strength=Smoothing(
                dx_expr, _WILDER_ALPHA, first=WILDER_PERIOD, seed=WILDER_PERIOD
            ),
        ),
        atr=_after_warm_up_expr(WILDER_PERIOD, "all_ranges", "0"),
        di_positive=_after_warm_up_expr(WILDER_PERIOD + 2, "positive", "0"),
        di_negative=_after_warm_up_expr(WILDER_PERIOD + 2, "negative", "0"),
        adx=_after_warm_up_expr(2 * WILDER_PERIOD, "strength", "0"),
    )


def with_force(bars: DataFrame, scan: Scan) -> DataFrame:
    """Add ``force_index``. The price change is relative to the immediately preceding bar, even if its close is null."""
    lagged = scan.with_previous(scan.number(bars), previous_close="close_price")
    numbered, scan = _number_non_null_rows(
        with_sql_columns(lagged, force="(close_price - previous_close) * volume"),
        scan,
        "force",
    )
    smoothed = scan.smooth(numbered, forces=Smoothing("force", span_to_alpha(13)))
    return _append_indicators(
        bars, smoothed, force_index=_after_warm_up_expr(13, "forces")
    )
