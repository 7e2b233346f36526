"""Dense, date-aligned datasets: one row per basket, member and step."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from closecast.columns import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    FEATURE_COLUMNS,
    INDICATOR_COLUMNS,
    LOT,
    TARGET_COLUMN,
)
from closecast.functions.sql import (
    with_sql_columns,
    to_aliased_columns,
    collect_ordered_list,
    string_literal_array,
)
from closecast.operators import baskets, lots
from closecast.operators.indicators import with_indicators
from closecast.operators.series import (
    DAILY,
    Series,
    by_ticker,
    fill_gaps,
    nullify_non_finite_bars,
    number_bars,
    get_earliest_bars,
    position_exprs,
)
from closecast.operators.skew import FanOutJoin, broadcast_if_small
from closecast.runtime import run_in_parallel, materialize, compute_task_count
from closecast.settings import SPARE_BARS, WARM_UP_BARS

# Number of bars dropped from the end of each ticker's history, so the latest close is never a target.
DROPPED_BARS = 2

MEMBER_COLUMNS = ("basket_id", "ticker", "ticker_idx")

_MEMBER_BARS = Series((LOT, "ticker_idx"), "bar_date")


class Panel:
    """The members, calendars and source bars of the baskets that have a dataset.

    Only bars are shuffled. They are joined to their baskets and partitioned by lot, and then ``prepare`` fills nulls
    and adds any missing ``columns``. ``check_completeness`` returns an ``is_complete`` flag per ticker; a basket is
    excluded if any member that has bars is incomplete.
    """

    def __init__(
        self,
        watchlist: DataFrame,
        bars: DataFrame,
        check_completeness: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame, Series], DataFrame],
        columns: Sequence[str],
        dropped_bars: int = 0,
    ):
        self.watchlist = watchlist
        self._bars = nullify_non_finite_bars(bars)
        self._prepare = prepare
        self._columns = columns
        self._dropped_bars = dropped_bars
        self._fan_out = FanOutJoin(watchlist)
        listed_members = baskets.members(watchlist)
        listed_bars = baskets.filter_listed_tickers(
            self._bars, broadcast_if_small(watchlist.select("ticker"))
        )
        dates = number_bars(by_ticker(listed_bars.select(*BAR_KEY))).selectExpr(
            "ticker",
            "bar_no",
            f"IF(bars_after < {dropped_bars}, NULL, bar_date) AS bar_date",
        )
        daily_calendars = baskets.build_daily_calendars(
            dates, listed_members, self._fan_out
        )
        self.tickers, calendars = run_in_parallel(
            watchlist.sparkSession,
            lambda: check_completeness(listed_bars),
            lambda: materialize(daily_calendars),
        )
        self.members = materialize(
            baskets.attach_calendars(
                get_usable_members(watchlist, self.tickers), calendars
            )
        )

    def steps(self) -> DataFrame:
        """Return one row per member and date in its basket's calendar, partitioned by lot."""
        (n_steps,) = (
            self.members.filter("ticker_idx = 0")
            .selectExpr("sum(n_tickers * size(calendar))")
            .first()
        )
        n_tasks = compute_task_count(
            self.members.sparkSession, n_steps or 0, lots.STEPS_PER_TASK
        )
        members = broadcast_if_small(self.members.select(*MEMBER_COLUMNS))
        member_bars = lots.assign_lots(
            self._fan_out.join(self._bars, members, sizes_known=True), n_tasks
        )
        numbered = with_sql_columns(
            with_sql_columns(member_bars, **position_exprs(_MEMBER_BARS)),
            bars_after=f"bars_after - {self._dropped_bars}",
        )
        first_group_members = lots.assign_lots(
            self.members.filter(f"ticker_idx % {lots.MEMBERS_PER_GROUP} = 0"), n_tasks
        )
        calendars = first_group_members.select(
            LOT, "calendar", "steps_before"
        ).dropDuplicates([LOT])
        aligned_bars = baskets.with_covered_days(
            numbered.join(calendars.hint("shuffle_hash"), LOT)
        )
        prepared = self._prepare(aligned_bars, _MEMBER_BARS)
        return baskets.explode_days(
            prepared.select(
                *aligned_bars.drop(*BAR_VALUE_COLUMNS).columns, *self._columns
            )
        )

    def findings(self) -> DataFrame:
        return findings(self.watchlist, self.tickers, self.members)


def findings(watchlist: DataFrame, tickers: DataFrame, members: DataFrame) -> DataFrame:
    """Report watchlist tickers with missing or incomplete bars, and baskets with no rows."""
    ticker_findings = (
        baskets.members(watchlist)
        .join(tickers, "ticker", "left")
        .filter("is_complete IS NOT TRUE")
        .select(
            "basket_id",
            "ticker",
            *to_aliased_columns(
                finding="IF(is_complete IS NULL, 'no_bars', 'incomplete')"
            ),
        )
    )
    empty_baskets = baskets.get_basket_ids(watchlist).join(
        members.filter("ticker_idx = 0"), "basket_id", "left_anti"
    )
    return ticker_findings.unionByName(
        with_sql_columns(empty_baskets, finding="'no_rows'"), allowMissingColumns=True
    )


def get_usable_members(watchlist: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the indexed members that have bars, excluding baskets where any such member is incomplete."""
    members_with_bars = baskets.members(watchlist).join(tickers, "ticker")
    incomplete_baskets = baskets.get_basket_ids(
        members_with_bars.filter("NOT is_complete")
    )
    return baskets.assign_member_indices(
        members_with_bars.join(incomplete_baskets, "basket_id", "left_anti")
    )


def _compute_completeness(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    is_complete = " AND ".join(f"count({name}) > 0" for name in required_columns)
    return materialize(
        df.groupBy("ticker").agg(
            *to_aliased_columns(is_complete=is_complete, n_bars="count(*)")
        )
    )


def feature_completeness(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Flag a ticker as ``is_complete`` if every feature has at least one non-null value to fill from.

    No feature looks ahead, so the earliest bars are enough to check most tickers. The rest use their full history.
    """
    n_initial_bars = WARM_UP_BARS + SPARE_BARS
    initial_bars = get_earliest_bars(bars, n_initial_bars, series)
    completeness = _compute_completeness(
        with_indicators(initial_bars, series=series), FEATURE_COLUMNS
    )
    is_resolved = f"(is_complete OR n_bars < {n_initial_bars})"
    unresolved = completeness.filter(f"NOT {is_resolved}")
    if not unresolved.isEmpty():
        features = with_indicators(
            by_ticker(
                baskets.filter_listed_tickers(bars, broadcast_if_small(unresolved))
            ),
            series=series,
        )
        completeness = completeness.filter(is_resolved).union(
            _compute_completeness(features, FEATURE_COLUMNS)
        )
    return completeness.drop("n_bars")


def build_bar_panel(watchlist: DataFrame, bars: DataFrame) -> Panel:
    """Build a panel of the seven bar value columns."""
    return Panel(
        watchlist,
        bars,
        lambda listed_bars: _compute_completeness(listed_bars, BAR_VALUE_COLUMNS).drop(
            "n_bars"
        ),
        lambda member_bars, series: fill_gaps(member_bars, BAR_VALUE_COLUMNS, series),
        BAR_VALUE_COLUMNS,
    )


def build_feature_panel(
    watchlist: DataFrame,
    bars: DataFrame,
    columns: Sequence[str] = (*FEATURE_COLUMNS, TARGET_COLUMN),
) -> Panel:
    """Build a feature panel with the next close as the target. All features are required, which takes 200 closes.

    Selecting fewer ``columns`` narrows the schema but does not change which rows are returned.
    """

    def with_features(member_bars: DataFrame, series: Series) -> DataFrame:
        # Forward-fill a missing next close from the current close. If both are null, they get the same fill value.
        next_close = f"coalesce(lead(close_price) {series.ordered}, close_price)"
        indicator_names = [name for name in INDICATOR_COLUMNS if name in columns]
        return with_indicators(
            member_bars, indicator_names, series=series, fill=True, target=next_close
        )

    return Panel(
        watchlist, bars, feature_completeness, with_features, columns, DROPPED_BARS
    )


def build_ordered_lists(members: DataFrame) -> DataFrame:
    """Return each basket's features and tickers as JSON arrays, in model input order."""
    return members.groupBy("basket_id").agg(
        *to_aliased_columns(
            feature_columns_json=f"to_json({string_literal_array(FEATURE_COLUMNS)})",
            tickers_json=f"to_json({collect_ordered_list('ticker', 'ticker_idx')})",
        )
    )
