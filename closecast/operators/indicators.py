"""The 28 technical indicators, computed with a single shuffle.

Rolling and cumulative indicators are window expressions. The others are added by one Arrow pass
over the partitions that those windows have already sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from closecast.columns import BAR_KEY, FEATURE_COLUMNS, INDICATOR_COLUMNS
from closecast.functions.arrays import (
    to_finite_array,
    find_key_slices,
    to_vector,
    rebatch_by_key,
)
from closecast.functions.numeric import finite_or_null
from closecast.functions.recurrences import create_indicators
from closecast.functions.sql import (
    select_derived_columns,
    to_aliased_columns,
    string_literal_array,
)
from closecast.operators.series import (
    BAR_POSITION_EXPRS,
    DAILY,
    Series,
    by_ticker,
    nullify_non_finite_bars,
    prepare_histories,
    number_bars,
)

# Indicators that remember every earlier bar, so that they change when the history is cut short.
LONG_MEMORY_INDICATORS = (
    "ema_50",
    "ema_200",
    "rsi",
    "macd",
    "atr",
    "obv",
    "adx",
    "psar",
    "force_index",
    "di_positive",
    "di_negative",
)

# The window indicators, and how many bars a series needs before each has a value.
_MIN_BARS_REQUIRED = {
    "obv": 1,
    "log_return": 2,
    "price_rate_of_change": 13,
    **dict.fromkeys(("vwap", "mfi", "stochastic_k", "williams_r"), 14),
    **dict.fromkeys(("bb_high", "bb_low"), 15),
    "stochastic_d": 16,
    **dict.fromkeys(
        ("donchian_high", "donchian_low", "keltner_high", "keltner_low"), 20
    ),
    **dict.fromkeys(("volume_sma", "chaikin_money_flow"), 20),
    "sma_50": 50,
}
LONGEST_WINDOW = max(_MIN_BARS_REQUIRED.values())


def _build_window_layers(
    series: Series, further: Mapping[str, str]
) -> list[dict[str, str]]:
    """The definitions of the rolling and cumulative indicators, arranged to need only two window passes.

    A missing value enters as NaN, which spoils every window that it is in without a count having to be kept
    beside each sum. Since ``max`` takes NaN as the greatest value and ``min`` would hide it, lows are negated.
    """
    prices = {
        "high": "high_price",
        "low": "low_price",
        "close": "close_price",
        "shares": "volume",
    }
    per_bar = {
        name: f"coalesce(double({column}), double('NaN'))"
        for name, column in prices.items()
    }
    first_pass = {
        "position": f"row_number() {series.ordered}",
        "previous_close": f"lag(close) {series.ordered}",
        "previous_typical": f"lag(typical) {series.ordered}",
        "close_12_back": f"lag(close, 12) {series.ordered}",
        "highest": f"max(high) {series.last(14)}",
        "lowest": f"-max(-low) {series.last(14)}",
        **further,
    }
    between_passes = {
        "money_flow": "typical * shares * coalesce(nanvl(sign(typical - previous_typical), 0), 0)",
        "location": "IF(high - low = 0, 0 * close, ((close - low) - (high - close)) / (high - low))",
        "signed_volume": "IF(close - previous_close < 0, -volume, volume)",
        "stochastic_k": "100 * try_divide(close - lowest, highest - lowest)",
        "williams_r": "-100 * try_divide(highest - close, highest - lowest)",
        "log_return": "ln(try_divide(close, previous_close))",
        "price_rate_of_change": "100 * try_divide(close - close_12_back, close_12_back)",
    }
    second_pass = {
        "sma_50": f"sum(close) {series.last(50)} / 50",
        "volume_sma": f"sum(shares) {series.last(20)} / 20",
        "located_volume": f"sum(location * shares) {series.last(20)} / 20",
        "donchian_high": f"max(high) {series.last(20)}",
        "donchian_low": f"-max(-low) {series.last(20)}",
        "keltner_high": f"sum(4 * high - 2 * low + close) {series.last(20)} / 3 / 20",
        "keltner_low": f"sum(4 * low - 2 * high + close) {series.last(20)} / 3 / 20",
        "close_mean": f"sum(close) {series.last(15)} / 15",
        "close_deviation": f"stddev_pop(close) {series.last(15)}",
        "vwap": f"try_divide(sum(typical * shares) {series.last(14)}, sum(shares) {series.last(14)})",
        "net_flow": f"sum(money_flow) {series.last(14)}",
        "total_flow": f"sum(abs(money_flow)) {series.last(14)}",
        "stochastic_d": f"sum(coalesce(stochastic_k, double('NaN'))) {series.last(3)} / 3",
        "obv": f"IF(volume IS NULL, NULL, sum(signed_volume) {series.so_far})",
    }
    band_centre = "IF(close_deviation = 0, close, close_mean)"
    combined = {
        "bb_high": f"{band_centre} + 2 * close_deviation",
        "bb_low": f"{band_centre} - 2 * close_deviation",
        "mfi": "50 * try_divide(total_flow + net_flow, total_flow)",
        "chaikin_money_flow": "try_divide(located_volume, volume_sma)",
        "opens_series": "position = 1",
    }
    shown = {
        name: f"IF(position >= {n_bars}, {finite_or_null(name)}, NULL)"
        for name, n_bars in _MIN_BARS_REQUIRED.items()
    }
    return [
        per_bar,
        {"typical": "(high + low + close) / 3"},
        first_pass,
        between_passes,
        second_pass,
        combined,
        shown,
    ]


def _add_stateful_indicators(
    batches: Iterable[pa.RecordBatch],
    key: Sequence[str],
    keep: Sequence[str],
    names: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted series through the trackers, which carry their state from batch to batch."""
    trackers = create_indicators(names)
    inputs = {name for tracker in trackers for name in tracker.inputs}
    for batch in batches:
        bars = {
            name: to_vector(batch, name).astype(float, copy=False) for name in inputs
        }
        opens_series = to_vector(batch, "opens_series")
        results = {
            name: np.empty(batch.num_rows)
            for tracker in trackers
            for name in tracker.outputs
        }
        with np.errstate(all="ignore"):
            for run in find_key_slices(batch, key):
                if opens_series[run.start]:
                    trackers = create_indicators(names)
                stretch = {name: values[run] for name, values in bars.items()}
                for tracker in trackers:
                    for name, values in tracker.advance(stretch).items():
                        results[name][run] = values
        columns = [
            *batch.select(keep).columns,
            *(to_finite_array(results[name]) for name in names),
        ]
        yield pa.record_batch(columns, names=[*keep, *names])


def _fill_series(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Fill every double column of sorted series forward, and then backward."""
    for batch, runs in rebatch_by_key(batches, key):
        row = np.arange(batch.num_rows)
        lengths = [run.stop - run.start for run in runs]
        starts = [run.start for run in runs]
        series_start = np.repeat(starts, lengths)
        columns = batch.columns
        for position, column in enumerate(columns):
            if column.null_count and pa.types.is_floating(column.type):
                present = column.is_valid().to_numpy(zero_copy_only=False)
                latest = np.maximum.accumulate(np.where(present, row, -1))
                first = np.minimum.reduceat(np.where(present, row, len(row)), starts)
                source = np.where(
                    latest >= series_start, latest, np.repeat(first, lengths)
                )
                columns[position] = column.take(
                    pa.array(source, mask=source == len(row))
                )
        yield pa.record_batch(columns, names=batch.column_names)


def with_indicators(
    bars: DataFrame,
    names: Sequence[str] = INDICATOR_COLUMNS,
    keep: Sequence[str] | None = None,
    series: Series = DAILY,
    fill: bool = False,
    **windows: str,
) -> DataFrame:
    """The ``keep`` columns of ``bars`` (all by default), any further ``windows``, and the named indicators.

    The bar values must be finite or null. An indicator is null while its window is not full or has a gap.
    With ``fill``, every double column is also filled forward and then backward; that happens in the same
    Arrow pass, because doing it afterwards would shuffle the wide rows a second time. ``windows`` are SQL
    expressions over the same series, which ride along in the indicators' first window pass.
    """
    keep = bars.columns if keep is None else keep
    rows, scan, schema = build_indicator_stages(
        bars, names, keep, series, fill, **windows
    )
    return (
        rows.mapInArrow(scan, schema).selectExpr(*keep, *windows, *names)
        if scan
        else rows
    )


class IndicatorStages(NamedTuple):
    """Sorted ``rows`` with their window indicators, and the Arrow pass that is left, if any, with its ``schema``."""

    rows: DataFrame
    scan: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None
    schema: StructType | None = None


def build_indicator_stages(
    bars: DataFrame,
    names: Sequence[str],
    keep: Sequence[str],
    series: Series,
    fill: bool,
    **windows: str,
) -> IndicatorStages:
    """:func:`with_indicators` for a caller that runs the Arrow pass within one of its own."""
    unknown = set(names) - set(INDICATOR_COLUMNS)
    if unknown:
        raise ValueError(f"unknown indicators: {', '.join(sorted(unknown))}")
    keep = list(keep)
    layers = _build_window_layers(series, windows)
    taken = set(keep) & set().union(*layers)
    if taken:
        raise ValueError(
            f"the indicators use these column names themselves: {', '.join(sorted(taken))}"
        )
    keep += windows
    tracked = [name for name in names if name not in _MIN_BARS_REQUIRED]
    key = series.key
    carried = [*keep, *(name for name in names if name in _MIN_BARS_REQUIRED)]
    if not tracked and not fill:
        return IndicatorStages(select_derived_columns(bars, layers, carried))

    inputs = [name for tracker in create_indicators(tracked) for name in tracker.inputs]
    needed = list(
        dict.fromkeys([*key, series.order, *carried, *inputs, "opens_series"])
    )
    rows = select_derived_columns(bars, layers, needed).sortWithinPartitions(
        *key, series.order
    )
    fields = [rows.schema[name] for name in carried] + [
        StructField(name, DoubleType()) for name in tracked
    ]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extended = _add_stateful_indicators(batches, key, carried, tracked)
        return _fill_series(extended, key) if fill else extended

    return IndicatorStages(rows, scan, StructType(fields))


def build_feature_table(bars: DataFrame) -> DataFrame:
    """All features of every stored bar, unfilled."""
    return with_indicators(prepare_histories(bars))


def compute_features_since(bars: DataFrame, changed: DataFrame) -> DataFrame:
    """The feature table of the ``changed`` tickers, from each one's ``first_changed_date`` on."""
    features = with_indicators(
        by_ticker(nullify_non_finite_bars(bars).join(changed, "ticker"))
    )
    return features.filter("bar_date >= first_changed_date").select(
        *BAR_KEY, *FEATURE_COLUMNS
    )


def audit_nulls(bars: DataFrame) -> DataFrame:
    """Per ticker and feature: how many nulls filling repairs from the past, from the future, or not at all."""
    features = with_indicators(
        prepare_histories(bars), bar_no=BAR_POSITION_EXPRS["bar_no"]
    )
    # A ticker has only a few different patterns of nulls, so bars are counted per pattern before they are
    # multiplied by the number of features.
    pattern = " + ".join(
        f"IF({name} IS NULL, 0L, {1 << bit}L)"
        for bit, name in enumerate(FEATURE_COLUMNS)
    )
    has_value = "bit_get(pattern, bit) = 1"
    patterns = features.groupBy("ticker", *to_aliased_columns(pattern=pattern)).agg(
        *to_aliased_columns(
            n_bars="count(*)", first_no="min(bar_no)", first_date="min(bar_date)"
        )
    )
    return (
        by_ticker(patterns)
        .selectExpr(
            "*",
            f"posexplode({string_literal_array(FEATURE_COLUMNS)}) AS (bit, feature)",
        )
        .groupBy("ticker", "feature")
        .agg(
            *to_aliased_columns(
                n_bars="sum(n_bars)",
                n_null=f"sum(IF({has_value}, 0, n_bars))",
                first_value_no=f"bigint(min(IF({has_value}, first_no, NULL)))",
                first_value_date=f"min(IF({has_value}, first_date, NULL))",
            )
        )
        .selectExpr(
            "ticker",
            "feature",
            "n_bars",
            "n_null",
            "coalesce(n_null - first_value_no, 0) AS n_forward",
            "coalesce(first_value_no, 0) AS n_backward",
            "IF(first_value_no IS NULL, n_null, 0) AS n_unfilled",
            "first_value_date",
        )
    )


def compute_window_drift(bars: DataFrame, n_bars: int) -> DataFrame:
    """Each long-memory indicator on a ticker's last bar: from its whole history, and from ``n_bars`` bars."""
    scopes = f"IF(bars_after < {n_bars}, array(true, false), array(true))"
    both = number_bars(prepare_histories(bars)).selectExpr(
        "*", f"explode({scopes}) AS is_full"
    )
    last_bars = with_indicators(
        both,
        LONG_MEMORY_INDICATORS,
        keep=[*BAR_KEY, "is_full", "bars_after"],
        series=Series(("ticker", "is_full"), "bar_date"),
    ).filter("bars_after = 0")
    return (
        last_bars.unpivot(
            [*BAR_KEY, "is_full"], list(LONG_MEMORY_INDICATORS), "indicator", "value"
        )
        .groupBy("ticker", "indicator", "bar_date")
        .agg(
            *to_aliased_columns(
                full_value="max(IF(is_full, value, NULL))",
                window_value="max(IF(is_full, NULL, value))",
            )
        )
    )
