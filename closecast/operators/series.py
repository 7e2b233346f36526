"""Window operations on time series.

A series of bars has at most one row per day (or minute), so its length is bounded by the calendar regardless of
table size, and one window partition per series is safe. Trades have no such bound; see ``ticks``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DateType

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS, TICKER_BUCKETS
from closecast.functions.numeric import finite_or_null
from closecast.functions.sql import (
    all_not_null,
    count_true,
    with_sql_columns,
    to_aliased_columns,
)
from closecast.operators.skew import is_broadcastable, top_n_per_key
from closecast.runtime import estimate_input_bytes, materialize, compute_task_count

# Target input size per task for sorting and window functions, roughly 250,000 stored bars.
BAR_BYTES_PER_TASK = 3 << 20


@dataclass(frozen=True)
class Series:
    """The partition key and sort order of a time series, with builders for its SQL window clauses."""

    key: tuple[str, ...]
    order: str

    def _over(self, frame: str = "") -> str:
        return (
            f"OVER (PARTITION BY {', '.join(self.key)} ORDER BY {self.order} {frame})"
        )

    @property
    def ordered(self) -> str:
        """The window with no explicit frame, for ``lag``, ``lead`` and ``row_number``."""
        return self._over()

    @property
    def earlier(self) -> str:
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def below(self) -> str:
        """The window over rows whose integer ``order`` value is less than the current row's."""
        return self._over("RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    @property
    def so_far(self) -> str:
        return self._over("ROWS UNBOUNDED PRECEDING")

    @property
    def whole(self) -> str:
        return self._over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def last(self, n_rows: int) -> str:
        """Return the trailing window of ``n_rows`` rows, including the current row."""
        return self._over(f"ROWS {n_rows - 1} PRECEDING")

    def following(self, n_rows: int) -> str:
        """Return the window of ``n_rows`` rows after the current row."""
        return self._over(f"ROWS BETWEEN 1 FOLLOWING AND {n_rows} FOLLOWING")


DAILY = Series(("ticker",), "bar_date")


def position_exprs(series: Series) -> dict[str, str]:
    """Return SQL expressions for a daily bar's position in its series."""
    return {
        "bar_no": f"row_number() {series.ordered} - 1",
        "bars_after": f"int(count(*) {series.whole}) - row_number() {series.ordered}",
        "next_date": f"lead(bar_date) {series.ordered}",
    }


# SQL expressions for a bar's position in its ticker's history.
BAR_POSITION_EXPRS = position_exprs(DAILY)


def nullify_non_finite_bars(bars: DataFrame) -> DataFrame:
    """Select the key and value columns of stored bars, replacing NaN and infinite values with null."""
    return bars.select(
        *BAR_KEY,
        *to_aliased_columns(
            **{name: finite_or_null(name) for name in BAR_VALUE_COLUMNS}
        ),
    )


def by_ticker(rows: DataFrame) -> DataFrame:
    """Repartition by ticker ahead of window operations.

    Window functions would trigger the same shuffle, but bars compress so well that adaptive query execution would
    coalesce the work into very few tasks. The partition count scales with the table to keep memory per task bounded.
    For an indexed table, the existing bucket count is used, so Spark skips the shuffle.
    """
    n_buckets = rows.schema["ticker"].metadata.get(TICKER_BUCKETS)
    return rows.repartition(
        n_buckets
        or compute_task_count(
            rows.sparkSession, estimate_input_bytes(rows), BAR_BYTES_PER_TASK
        ),
        "ticker",
    )


def prepare_histories(bars: DataFrame) -> DataFrame:
    """Prepare stored bars for window operations: repartition by ticker and replace non-finite values with null."""
    return nullify_non_finite_bars(by_ticker(bars))


def closes(bars: DataFrame) -> DataFrame:
    """Return the key and close price of each bar with a finite close."""
    return bars.select(*BAR_KEY, "close_price").filter(
        "abs(close_price) < double('inf')"
    )


def number_bars(bars: DataFrame) -> DataFrame:
    """Add each bar's position in its ticker's history: zero-based ``bar_no``, ``bars_after`` and ``next_date``."""
    return with_sql_columns(bars, **BAR_POSITION_EXPRS)


def keep_latest_bars(numbered_bars: DataFrame, n_bars: int) -> DataFrame:
    """Keep each ticker's latest ``n_bars`` bars and renumber them from 0."""
    return with_sql_columns(
        numbered_bars.filter(f"bars_after < {n_bars}"),
        bar_no=f"least(bar_no, {n_bars - 1} - bars_after)",
    )


def get_latest_bars(bars: DataFrame, n_bars: int) -> DataFrame:
    """Like :func:`keep_latest_bars`, but for unnumbered bars. Each task drops its older bars before the shuffle."""
    return number_bars(top_n_per_key(bars, DAILY.key, f"{DAILY.order} DESC", n_bars))


def get_earliest_bars(
    bars: DataFrame, n_bars: int, series: Series = DAILY
) -> DataFrame:
    """Return the first ``n_bars`` bars of each series, partitioned by ticker.

    Most later bars are filtered out before the shuffle, without a sort, by broadcasting one cutoff row per series.
    If there are too many series to broadcast, all bars are shuffled and then filtered.
    """
    if TICKER_BUCKETS not in bars.schema["ticker"].metadata:
        cutoffs = materialize(_compute_cutoff_times(bars, n_bars, series))
        if is_broadcastable(cutoffs):
            bars_with_cutoff = bars.join(broadcast(cutoffs), list(series.key), "left")
            bars = bars_with_cutoff.filter(
                f"({series.order} > reached_by) IS NOT TRUE"
            ).select(bars.columns)
    return top_n_per_key(by_ticker(bars), series.key, series.order, n_bars)


def _compute_cutoff_times(bars: DataFrame, n_bars: int, series: Series) -> DataFrame:
    """Find a time by which each series has ``n_bars`` bars, from monthly or hourly counts. Shorter series are omitted."""
    unit = "MONTH" if bars.schema[series.order].dataType == DateType() else "HOUR"
    period_counts = bars.groupBy(
        *series.key, *to_aliased_columns(period=f"date_trunc('{unit}', {series.order})")
    ).agg(
        *to_aliased_columns(n_in_period="count(*)", period_end=f"max({series.order})")
    )
    running_counts = with_sql_columns(
        period_counts,
        n_so_far=f"sum(n_in_period) {Series(series.key, 'period_end').so_far}",
    )
    return (
        running_counts.filter(f"n_so_far >= {n_bars}")
        .groupBy(*series.key)
        .agg(*to_aliased_columns(reached_by="min(period_end)"))
    )


def fill_expr(column: str, series: Series = DAILY) -> str:
    """Return a SQL expression that forward-fills nulls in ``column`` and backward-fills any leading nulls."""
    return f"coalesce(last({column}, true) {series.so_far}, first({column}, true) {series.whole})"


def fill_gaps(
    rows: DataFrame, columns: Sequence[str], series: Series = DAILY
) -> DataFrame:
    """Forward-fill and then backward-fill ``columns``, counting each row's filled values in ``n_filled``."""
    null_count_expr = count_true(f"{name} IS NULL" for name in columns)
    filled = with_sql_columns(
        rows,
        n_filled=null_count_expr,
        **{name: fill_expr(name, series) for name in columns},
    )
    return with_sql_columns(filled, n_filled=f"n_filled - {null_count_expr}")


def label_next_close(
    bars: DataFrame, columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Fill ``columns``, label each bar with the next bar's close, and drop rows that still contain nulls."""
    labelled = with_sql_columns(
        fill_gaps(prepare_histories(bars), columns).select(*BAR_KEY, *columns),
        target=f"lead(close_price) {DAILY.ordered}",
        target_date=f"lead(bar_date) {DAILY.ordered}",
    )
    return labelled.filter(all_not_null([*columns, "target"]))


def build_sequences(
    rows: DataFrame,
    series: Series,
    length: int,
    inputs: dict[str, str],
    labels: dict[str, str],
    horizon: int = 1,
) -> DataFrame:
    """Build sliding-window samples of ``length`` rows from each series, labelled by the rows that follow.

    Each sample is its last input row plus these columns: ``sample_no``, ``first_date``, ``last_date``, a list
    over the input rows for each of ``inputs``, and the next row's value for each of ``labels`` (a list of
    the next ``horizon`` values if ``horizon`` > 1). Values collected into lists must not be null.
    """
    if horizon == 1:
        label_columns = {
            name: f"lead({sql}) {series.ordered}" for name, sql in labels.items()
        }
    else:
        label_columns = {
            name: f"collect_list({sql}) {series.following(horizon)}"
            for name, sql in labels.items()
        }
    samples = with_sql_columns(
        rows,
        sample_no=f"row_number() {series.ordered} - {length}",
        first_date=f"lag(bar_date, {length - 1}) {series.ordered}",
        last_date="bar_date",
        is_labelled=f"lead(bar_date, {horizon}) {series.ordered} IS NOT NULL",
        **{
            name: f"collect_list({sql}) {series.last(length)}"
            for name, sql in inputs.items()
        },
        **label_columns,
    )
    return samples.filter("sample_no >= 0 AND is_labelled").drop("is_labelled")
