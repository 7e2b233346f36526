"""Basket membership and alignment of members to a shared calendar.

Both keys can be skewed: one basket may contain a large share of all tickers, and one ticker may be in a large share
of all baskets. Bars are therefore never partitioned by basket alone. Only the calendar, a list of dates, is collected
per basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from closecast.functions.sql import with_sql_columns, to_aliased_columns
from closecast.operators.series import BAR_POSITION_EXPRS
from closecast.operators.skew import FanOutJoin, number_rows
from closecast.runtime import get_task_count

# Maximum members of one basket per task when assigning indices or attaching calendars.
_MEMBERS_PER_TASK = 1024


def members(watchlist: DataFrame) -> DataFrame:
    """Deduplicate each basket's tickers, keeping the first list position of each."""
    return watchlist.groupBy("basket_id", "ticker").agg(
        *to_aliased_columns(list_pos="min(list_pos)")
    )


def get_basket_ids(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("basket_id").distinct()


def filter_listed_tickers(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep the rows whose ticker appears in ``watchlist``."""
    return df.join(watchlist.select("ticker").distinct(), "ticker", "left_semi")


def join_baskets(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fan out each ticker's rows to every basket that contains it."""
    return FanOutJoin(watchlist).join(df, members(watchlist).drop("list_pos"))


def assign_member_indices(basket_members: DataFrame) -> DataFrame:
    """Replace ``list_pos`` with ``ticker_idx``, a contiguous zero-based index within each basket."""
    segments = with_sql_columns(
        basket_members, segment=f"floor(list_pos / {_MEMBERS_PER_TASK})"
    )
    numbered = number_rows(segments, "ticker_idx", ["basket_id"], "list_pos")
    return numbered.selectExpr("basket_id", "ticker", "int(ticker_idx) AS ticker_idx")


def build_calendars(member_bars: DataFrame, **agg_exprs: str) -> DataFrame:
    """Build each basket's sorted ``calendar`` of distinct bar dates, plus any extra aggregates in ``agg_exprs``."""
    return member_bars.groupBy("basket_id").agg(
        *to_aliased_columns(calendar="sort_array(collect_set(bar_date))", **agg_exprs)
    )


def build_daily_calendars(
    numbered_bars: DataFrame, basket_members: DataFrame, fan_out: FanOutJoin
) -> DataFrame:
    """Build each basket's sorted ``calendar`` of bar dates, with ``n_tickers`` counting the members that have bars.

    Each ticker's dates are pre-aggregated into one bitmask per 64 days. Only the masks are fanned out to its baskets,
    where they are merged without sorting. A bar with a null date counts towards ``n_tickers`` but adds no date.
    """
    ticker_masks = numbered_bars.groupBy(
        "ticker", *to_aliased_columns(span="shiftright(unix_date(bar_date), 6)")
    ).agg(
        *to_aliased_columns(
            mask="bit_or(shiftleft(1L, unix_date(bar_date) & 63))",
            n_tickers="count_if(bar_no = 0)",
        )
    )
    member_masks = fan_out.join(ticker_masks, basket_members)
    basket_masks = member_masks.groupBy("basket_id", "span").agg(
        *to_aliased_columns(mask="bit_or(mask)", n_tickers="sum(n_tickers)")
    )
    set_bits_expr = "filter(sequence(0, 63), bit -> bit_get(mask, bit) = 1)"
    dates = with_sql_columns(
        basket_masks,
        dates=f"transform({set_bits_expr}, bit -> date_from_unix_date(span * 64 + bit))",
    )
    return dates.groupBy("basket_id").agg(
        *to_aliased_columns(
            calendar="sort_array(flatten(collect_list(dates)))",
            n_tickers="sum(n_tickers)",
        )
    )


def join_members_to_baskets(
    numbered_members: DataFrame, basket_rows: DataFrame, **derived_exprs: str
) -> DataFrame:
    """Join members to their basket's rows, salting the join key to spread large baskets across tasks.

    ``basket_rows`` must include ``n_tickers``. ``derived_exprs`` are evaluated on the basket rows after the shuffle.
    """
    salt_expr = f"explode(sequence(0, (n_tickers - 1) DIV {_MEMBERS_PER_TASK}))"
    salted_baskets = with_sql_columns(basket_rows, part=salt_expr).repartition(
        get_task_count(basket_rows.sparkSession), "basket_id", "part"
    )
    salted_members = with_sql_columns(
        numbered_members, part=f"ticker_idx DIV {_MEMBERS_PER_TASK}"
    )
    return salted_members.join(
        with_sql_columns(salted_baskets, **derived_exprs).hint("shuffle_hash"),
        ["basket_id", "part"],
    ).drop("part")


def _has_daily_calendar(df: DataFrame) -> bool:
    return df.schema["calendar"].dataType.elementType == DateType()


def attach_calendars(
    numbered_members: DataFrame, basket_calendars: DataFrame
) -> DataFrame:
    """Add the basket's ``calendar`` and ``n_tickers`` to each member, dropping members of baskets without a calendar.

    Daily calendars also get ``steps_before``, an index for constant-time date-to-step lookups: entry k counts the
    calendar dates before the first date plus k days. Timestamp calendars are scanned linearly, so they must be short.
    """
    steps_before = """
        flatten(transform(calendar, (day, step) ->
            array_repeat(step, coalesce(datediff(day, get(calendar, step - 1)), 1))))"""
    basket_rows = basket_calendars.select("basket_id", "n_tickers", "calendar")
    if not _has_daily_calendar(basket_rows):
        return join_members_to_baskets(numbered_members, basket_rows)
    return join_members_to_baskets(
        numbered_members, basket_rows, steps_before=steps_before
    )


def align_to_calendar(member_bars: DataFrame) -> DataFrame:
    """Return one row per member and basket calendar date, given numbered bars joined to members with calendars.

    Each bar is forward-filled up to the next bar, or to the end of the calendar for a ticker's last bar. The first bar
    is also backfilled to the start. Exploding each bar over a calendar slice avoids a date spine join and a window
    sort. Adds ``step_no``, ``n_steps`` and ``observed``, which is false for filled rows.
    """
    return explode_days(with_covered_days(member_bars))


def with_covered_days(member_bars: DataFrame) -> DataFrame:
    """Replace each bar's calendar and position columns with ``n_steps``, ``first_step`` and the ``days`` it covers.

    ``days`` is null for bars with a negative ``bars_after``.
    """

    def build_step_expr(date_column: str) -> str:
        if not _has_daily_calendar(member_bars):
            return f"size(filter(calendar, moment -> moment < {date_column}))"
        return f"coalesce(get(steps_before, greatest(datediff({date_column}, calendar[0]), 0)), size(calendar))"

    step_ranges = with_sql_columns(
        member_bars,
        n_steps="size(calendar)",
        first_step=f"IF(bar_no = 0, 0, {build_step_expr('bar_date')})",
        end_step=f"IF(bars_after = 0, size(calendar), {build_step_expr('next_date')})",
    )
    days_expr = "IF(bars_after < 0, NULL, slice(calendar, first_step + 1, end_step - first_step))"
    return with_sql_columns(step_ranges, days=days_expr).drop(
        "calendar", "steps_before", "end_step", *BAR_POSITION_EXPRS
    )


def explode_days(bars: DataFrame) -> DataFrame:
    """Explode each bar from :func:`with_covered_days` into one row per covered day."""
    return bars.selectExpr("*", "posexplode(days) AS (copy_no, day)").selectExpr(
        *(
            name
            for name in bars.columns
            if name not in ("bar_date", "n_steps", "first_step", "days")
        ),
        "day AS bar_date",
        "first_step + copy_no AS step_no",
        "n_steps",
        "day = bar_date AS observed",
    )
