"""Incremental bar ingestion: fetch planning, watermarks, upserts and change detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS
from closecast.functions.numeric import finite_or_null
from closecast.functions.sql import with_sql_columns, literal, to_aliased_columns
from closecast.operators.series import DAILY, Series
from closecast.operators.skew import lookup_join
from closecast.settings import WARM_UP_BARS

# Derive new bar IDs from the natural key so that they are stable across repeated writes.
_NEW_BAR_ID = "xxhash64(ticker, bar_date)"


def high_water_marks(bars: DataFrame) -> DataFrame:
    """Return the latest stored date for each ticker."""
    return bars.groupBy("ticker").agg(*to_aliased_columns(last_date="max(bar_date)"))


def compute_monthly_watermarks(bars: DataFrame) -> DataFrame:
    """Return the latest date and bar count per ticker and month. ``is_newest`` flags each ticker's latest month."""
    by_month = bars.groupBy(
        "ticker", *to_aliased_columns(month="trunc(bar_date, 'month')")
    )
    watermarks = by_month.agg(
        *to_aliased_columns(bar_date="max(bar_date)", n_bars="count(*)")
    )
    return with_sql_columns(
        watermarks, is_newest=f"lead(bar_date) {DAILY.ordered} IS NULL"
    )


def find_lookback_months(
    watermarks: DataFrame, cutoffs: DataFrame, n_bars: int
) -> DataFrame:
    """Return the months needed to read each ticker's last ``n_bars`` bars before its ``cutoff``.

    ``watermarks`` is the output of :func:`compute_monthly_watermarks`.
    """
    prior_months = (
        with_sql_columns(watermarks, month="trunc(bar_date, 'month')")
        .join(cutoffs, "ticker")
        .filter("month < cutoff")
    )
    n_newer_expr = f"sum(IF(bar_date < cutoff, n_bars, 0)) {Series(('ticker', 'cutoff'), 'month DESC').earlier}"
    return (
        with_sql_columns(prior_months, n_newer=f"coalesce({n_newer_expr}, 0)")
        .filter(f"n_newer < {n_bars}")
        .select("month")
        .distinct()
    )


def plan_fetch(
    watchlist: DataFrame, bars: DataFrame, today: date, history_years: int
) -> DataFrame:
    """Determine the fetch mode (full, incremental or skip) and start date for each watchlist ticker."""
    today_sql = literal(today)
    tickers = watchlist.select("ticker").distinct()
    return with_sql_columns(
        tickers.join(high_water_marks(bars), "ticker", "left"),
        fetch_mode=f"""
            CASE WHEN last_date IS NULL THEN 'full' WHEN last_date < {today_sql} THEN 'incremental' ELSE 'skip' END""",
        start_date=f"""
            CASE WHEN last_date IS NULL THEN add_months({today_sql}, {-12 * history_years})
                 WHEN last_date < {today_sql} THEN date_add(last_date, 1) END""",
    )


def filter_planned_deliveries(
    deliveries: DataFrame, plan: DataFrame, today: date
) -> DataFrame:
    """Filter delivered bars to the tickers and date ranges in the fetch plan."""
    planned_bars = deliveries.join(plan, "ticker").filter(
        f"bar_date BETWEEN start_date AND {literal(today)}"
    )
    return planned_bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "fetch_mode")


def filter_past_high_water_mark(candidates: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep candidates newer than their ticker's high-water mark, if it has one, and assign each a ``bar_id``."""
    with_watermarks = candidates.join(high_water_marks(bars), "ticker", "left")
    return with_sql_columns(
        with_watermarks.filter("last_date IS NULL OR bar_date > last_date"),
        bar_id=_NEW_BAR_ID,
    )


def to_stored_bars(deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Convert deliveries to the bars table schema, with ``origin`` marking each row as inserted or updated.

    Updates preserve the existing bar's ID and original fetch time.
    """
    stored_bars = bars.selectExpr(
        *BAR_KEY, "bar_id AS stored_id", "fetched_at AS stored_at"
    )
    return lookup_join(deliveries, stored_bars, BAR_KEY).select(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        *to_aliased_columns(
            bar_id=f"coalesce(stored_id, {_NEW_BAR_ID})",
            fetched_at="coalesce(stored_at, first_fetched_at)",
            origin="IF(stored_id IS NULL, 'inserted', 'updated')",
        ),
    )


def merge_deliveries(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the key and value columns of all bars after upserting the deliveries."""
    columns = [*BAR_KEY, *BAR_VALUE_COLUMNS]
    return (
        bars.join(deliveries, list(BAR_KEY), "left_anti")
        .select(columns)
        .union(deliveries.select(columns))
    )


def find_first_changed_dates(bars: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the ``first_changed_date`` of each ticker with new or modified bars relative to ``baseline``."""
    # Shuffle only a hash of the values. Adding 0 normalizes -0.0 to 0.0.
    values_sql = ", ".join(
        f"coalesce({finite_or_null(name)} + 0, double('NaN'))"
        for name in BAR_VALUE_COLUMNS
    )
    bars, baseline = (
        df.selectExpr(*BAR_KEY, f"xxhash64({values_sql}) AS digest")
        for df in (bars, baseline)
    )
    changed_bars = bars.join(baseline, bars.columns, "left_anti")
    return changed_bars.groupBy("ticker").agg(
        *to_aliased_columns(first_changed_date="min(bar_date)")
    )


def summarize_feed_changes(deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Count each ticker's appended, backfilled, corrected and unchanged deliveries, and find its first changed date."""
    stored_bars = bars.select(
        *BAR_KEY,
        *to_aliased_columns(
            is_stored="true",
            **{f"stored_{name}": finite_or_null(name) for name in BAR_VALUE_COLUMNS},
        ),
    )
    is_unchanged = " AND ".join(
        f"{name} <=> stored_{name}" for name in BAR_VALUE_COLUMNS
    )
    change_type_expr = f"""
        CASE WHEN is_stored THEN IF({is_unchanged}, 'unchanged', 'corrected')
             WHEN bar_date < last_date THEN 'backfilled' ELSE 'appended' END"""
    change_types = ("appended", "backfilled", "corrected", "unchanged")
    joined = lookup_join(deliveries, stored_bars, BAR_KEY).join(
        high_water_marks(bars), "ticker", "left"
    )
    return (
        with_sql_columns(joined, effect=change_type_expr)
        .groupBy("ticker")
        .agg(
            *to_aliased_columns(
                **{
                    f"n_{name}": f"count_if(effect = '{name}')" for name in change_types
                },
                first_changed_date="min(IF(effect = 'unchanged', NULL, bar_date))",
            )
        )
    )


def summarize_coverage(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarize the history of each watchlist or stored ticker, and whether it covers the indicator warm-up period."""
    basket_counts = watchlist.groupBy("ticker").agg(
        *to_aliased_columns(n_baskets="count(DISTINCT basket_id)")
    )
    bar_stats = bars.groupBy("ticker").agg(
        *to_aliased_columns(
            n_bars="count(*)",
            n_closes=f"count({finite_or_null('close_price')})",
            first_date="min(bar_date)",
            last_date="max(bar_date)",
        )
    )
    return with_sql_columns(
        basket_counts.join(bar_stats, "ticker", "full").fillna(
            0, ["n_baskets", "n_bars", "n_closes"]
        ),
        coverage=f"""
            CASE WHEN n_bars = 0 THEN 'missing' WHEN n_baskets = 0 THEN 'unlisted'
                 WHEN n_closes < {WARM_UP_BARS} THEN 'short' ELSE 'ok' END""",
    )
